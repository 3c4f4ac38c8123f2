"""Accept or reject web addresses: site rules first, a character language model for the rest.

Rules name a host and the start of a path; the longest rule that fits decides. Addresses that
no rule covers are judged by how they are spelled: two smoothed variable-order Markov models,
one of allowed and one of blocked addresses, each give a log-likelihood. Their difference per
character is compared with a threshold calibrated on labelled addresses the models didn't see.

The models learn from addresses that the rules decide, at most `sample_rows` of each kind (those
with the smallest hashes), so they stay small enough to send to every executor; every address
of the table is judged. They read all that follows the scheme, query and fragment included, or
the whole text where there is no "://"; such a text has an empty host and path for the rules. A
null address has a difference of zero and is judged by the threshold like any other. With no
labelled addresses of one kind the difference is zero throughout and everything is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START = "\x02"


@dataclass(frozen=True)
class Rule:
    """`site` is a host followed by the start of a path, such as `example.org/es/`."""

    site: str
    verdict: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def spelling_of(url: Column) -> Column:
    """The address without its scheme, its host in lower case."""
    part = lambda group: F.regexp_extract(url, r"(?s)^(?:.*?://)?([^/?#]*)(.*)", group)
    return F.coalesce(F.concat(_ascii_lower(part(1)), part(2)), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (site, verdict) of the longest rule for the host or a parent domain, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.site)):
        fits = (F.concat(F.lit("."), host).endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


class MarkovModel:
    """Character model that mixes contexts of 0 to `order` characters.

    A context's weight grows with how often it was seen against how many different characters
    followed it; what is left goes to the next shorter context, and in the end to a uniform
    chance over all bytes.
    """

    def __init__(self, counts: dict[str, int], order: int) -> None:
        """`counts`: how often each string of 1 to order + 1 characters occurs."""
        self.counts, self.order = counts, order
        self.totals: dict[str, int] = {}
        self.kinds: dict[str, int] = {}
        for gram, n in counts.items():
            self.totals[gram[:-1]] = self.totals.get(gram[:-1], 0) + n
            self.kinds[gram[:-1]] = self.kinds.get(gram[:-1], 0) + 1

    def log_likelihood(self, text: str) -> float:
        padded = _START * self.order + text
        total = 0.0
        for i in range(self.order, len(padded)):
            p = 1 / 256
            for k in range(self.order + 1):
                context = padded[i - k : i]
                seen = self.totals.get(context)
                if not seen:
                    break
                kinds = self.kinds[context]
                p = (self.counts.get(padded[i - k : i + 1], 0) + kinds * p) / (seen + kinds)
            total += log(p)
        return total


def fit_models(labelled: DataFrame, order: int, sample_rows: int) -> dict[str, MarkovModel]:
    """A model per verdict from rows (verdict, address); counts are made by Spark."""
    samples = [
        labelled.where(F.col("verdict") == v).orderBy(F.xxhash64("address"), "address").limit(sample_rows) for v in ("allow", "block")
    ]
    padded = samples[0].union(samples[1]).select("verdict", F.concat(F.lit(_START * order), "address").alias("a"))

    def grams(size: int) -> Column:
        """Every string of `size` characters that ends on a character of the address itself."""
        return F.transform(F.sequence(F.lit(order + 1), F.length("a")), lambda i: F.substring(F.col("a"), i - (size - 1), F.lit(size)))

    every = F.flatten(F.array(*[grams(k + 1) for k in range(order + 1)]))
    counts = (
        padded.where(F.length("a") > order).select("verdict", F.explode(every).alias("gram"))
        .groupBy("verdict", "gram").agg(F.count("*").alias("n")).collect()
    )  # bounded by sample_rows
    return {v: MarkovModel({r.gram: r.n for r in counts if r.verdict == v}, order) for v in ("allow", "block")}


def ratio(address: Column, models: dict[str, MarkovModel]) -> Column:
    """Log-likelihood of being allowed less that of being blocked, per character."""
    allow, block = models["allow"], models["block"]
    usable = bool(allow.counts and block.counts)

    @F.arrow_udf("double")
    def run(addresses: pa.Array) -> pa.Array:
        texts = [a.as_py() or "" for a in addresses]
        return pa.array([(allow.log_likelihood(t) - block.log_likelihood(t)) / len(t) if t and usable else 0.0 for t in texts], pa.float64())

    return run(address)


def judge(pages: DataFrame, rules: list[Rule], order: int = 4, sample_rows: int = 20_000, keep_share: float = 0.98) -> DataFrame:
    """One row per row of `pages` (page_id, url): page_id, host, path, rule, verdict, score.

    The threshold lets `keep_share` of held-out allowed addresses pass, and is never above
    zero, where both models find an address equally likely. A tenth of the labelled addresses,
    picked by hash, is held out.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), spelling_of(F.col("url")).alias("address"))
    ruled = parts.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    labelled = ruled.where("fit is not null").select("fit.verdict", "address").distinct()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "address"), F.lit(10)) == 0
    models = fit_models(labelled.where(~held_out), order, sample_rows)
    tried = labelled.where(held_out & (F.col("verdict") == "allow")).select(ratio(F.col("address"), models).alias("score"))
    threshold = tried.agg(F.percentile_approx("score", 1 - keep_share, 10_000)).first()[0]
    threshold = min(0.0, threshold if threshold is not None else 0.0)
    scored = ruled.withColumn("score", ratio(F.col("address"), models))
    return scored.select(
        "page_id", "host", "path", F.col("fit.site").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score",
    )

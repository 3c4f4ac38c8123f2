"""Find credentials in text: known formats and runs of characters that look random.

Known formats are assignments to a name such as `token` or `api_key`, cloud access keys and
long hexadecimal runs. Beside them, candidate strings (runs of letters, digits and `+/_=-`)
are scanned with a sliding window: the window's character counts are kept up to date as it
moves by one character, which gives its Shannon entropy at every place. Each character class
has its own threshold, since 16 symbols can't reach the entropy of 64. Checksums of packages and
UUIDs are left out, and so are random-looking spans that lie wholly inside one of a known format.
Of a candidate, parts that call themselves examples are blanked; of an address, the host and parts
made of words and numbers are. The rest is scanned like any text.

Everything is built from Spark's own functions. Spans count characters from 0, end excluded.
A null text is empty and has no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
#: Kinds of spans in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Least entropy in bits per character of a suspicious window, for hexadecimal and for other candidates.
HEX_BITS, MIXED_BITS = 2.9, 3.75
ALLOWED = (
    r"(?i)^sha(1|224|256|384|512)[-_=]",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)
#: What an obvious example holds. It says so of its part of a candidate, not of what follows.
EXAMPLE = r"(?i)example|sample|dummy|placeholder|0123456789|abcdefgh|x{8}"
ALLOWED_BEFORE = r"(?i)sha(1|224|256|384|512)[-:= ]+$"

ADDRESS = r"://[^\s\"'<>]+"
_MIXED_PART = r"[A-Za-z][0-9]|[0-9][A-Za-z]"
_UUID_PART = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/?$"

_BLOCK = 256


def running_total(lengths: Column) -> Column:
    """Inclusive running sums of an int array, in blocks so that long arrays stay cheap."""
    last = lambda a: F.element_at(a, -1)
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(lengths) - 1, F.lit(0)) / _BLOCK).cast("int")),
        lambda b: F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK)),
    )
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, x: s + x))
    starts = F.aggregate(sums, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(last(s) + x)))
    inner = lambda b, start: F.slice(F.aggregate(b, F.array(start), lambda s, x: F.concat(s, F.array(last(s) + x))), 2, _BLOCK)
    return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), inner))


def _entropy_spans(value: Column, offset: Column) -> Column:
    """Array of (start, end) where windows of a candidate are too random for its class.

    Moving the window takes one character out of the counts and puts one in; each step adjusts
    the sum of n * log2(n) by the two counts that changed. Overlapping windows become one span.
    """
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c))
    least = F.when(value.rlike("^/*[0-9A-Fa-f]+/*$"), HEX_BITS).otherwise(MIXED_BITS)
    # Bound once: what a step refers to is otherwise worked out again at every step.
    bound = F.array(F.struct(codes.alias("codes"), least.alias("least")))
    return F.transform(bound, lambda b: _random_windows(b["codes"], b["least"], offset))[0]


def _random_windows(codes: Column, least: Column, offset: Column) -> Column:
    n_log_n = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def moves(i: Column) -> Column:
        out = F.when(i > WINDOW, F.struct(F.element_at(codes, i - WINDOW).alias("code"), F.lit(-1).alias("by"), F.lit(0).alias("at")))
        return F.array(out, F.struct(F.element_at(codes, i).alias("code"), F.lit(1).alias("by"), i.alias("at")))

    steps = F.filter(F.flatten(F.transform(F.sequence(F.lit(1), F.size(codes)), moves)), lambda s: s.isNotNull())
    span = "struct<start:int,end:int>"
    first = F.struct(
        F.repeat(F.lit("A"), 128).alias("counts"), F.lit(0.0).alias("total"),
        F.array().cast(f"array<{span}>").alias("spans"), F.lit(None).cast(span).alias("open"),
    )
    closed = lambda state: F.when(state["open"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(state["open"])))

    def move(state: Column, step: Column) -> Column:
        # a character of `counts` per code: A for none, B for one and so on
        count = F.ascii(F.substring(state["counts"], step["code"] + 1, F.lit(1))) - ord("A")
        total = state["total"] - F.element_at(n_log_n, count + 1) + F.element_at(n_log_n, count + step["by"] + 1)
        counts = F.overlay(state["counts"], F.char(count + step["by"] + ord("A")), step["code"] + 1, F.lit(1))
        random = (step["at"] >= WINDOW) & (log2(WINDOW) - total / WINDOW >= least)
        start, end = offset + step["at"] - WINDOW, offset + step["at"]
        joins = F.coalesce(state["open"]["end"] >= start, F.lit(False))
        here = F.struct(F.when(joins, state["open"]["start"]).otherwise(start).cast("int").alias("start"), end.cast("int").alias("end"))
        return F.struct(
            counts.alias("counts"), total.alias("total"),
            F.when(random & ~joins, closed(state)).otherwise(state["spans"]).alias("spans"), F.when(random, here).otherwise(state["open"]).alias("open"),
        )

    return F.aggregate(steps, first, move, closed)


def _located(matches: Column, pieces: Column) -> Column:
    """Array of (start, end, value, before) from a pattern's matches and the text between them."""
    gaps = F.slice(pieces, F.lit(1), F.size(matches))
    ends = running_total(F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.length(m)))
    parts = F.arrays_zip(matches.alias("value"), ends.alias("end"), gaps.alias("gap"))
    return F.transform(
        parts,
        lambda p: F.struct(
            (p["end"] - F.length(p["value"])).alias("start"), p["end"].alias("end"), p["value"].alias("value"),
            F.substring(p["gap"], -20, 20).alias("before"),
        ),
    )


def _blanked(text: Column, after: str, harmless: Callable[[Column], Column]) -> Column:
    """Text whose harmless parts are overwritten with slashes; a part ends after one of `after`."""
    blank = lambda part: F.when(harmless(part), F.repeat(F.lit("/"), F.length(part))).otherwise(part)
    return F.array_join(F.transform(F.split(text, f"(?<=[{after}])"), blank), "")


def _without_harmless_parts(text: Column) -> Column:
    """A text of the same length whose addresses keep only the parts that may hold a credential.

    Those are logins, parts of the path and values of the query that mix letters and digits and
    aren't UUIDs. The host goes.
    """
    plain = lambda part: ~part.rlike(_MIXED_PART) | part.rlike(_UUID_PART)

    def clean(address: Column) -> Column:
        piece = lambda pattern: F.regexp_extract(address, r"(?s)^://([^/?#]*@)?([^/?#]*)([^?#]*)(.*)$", pattern)
        host = F.repeat(F.lit("/"), F.length(piece(2)))
        return F.concat(F.lit("://"), _blanked(piece(1), ":=@", plain), host, _blanked(piece(3), "/", plain), _blanked(piece(4), "=", plain))

    found, between = F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(0)), F.split(text, ADDRESS, -1)
    pairs = F.zip_with(between, F.concat(F.transform(found, clean), F.array(F.lit(""))), lambda b, a: F.concat(b, a))
    return F.when(text.contains("://"), F.array_join(pairs, "")).otherwise(text)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id and spans, an array of (start, rank, end) in order.

    `rank` is the place of the span's kind in KINDS.
    """
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("cleaned", _without_harmless_parts(F.col("text")))
    source = dict(zip(KINDS, ("text", "text", "text", "cleaned")))
    found = texts.select("*", *[F.regexp_extract_all(source[k], F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()])
    cut = found.select("doc_id", *patterns, *[F.when(F.size(k) > 0, F.split(source[k], p, -1)).alias(f"{k}_gaps") for k, p in patterns.items()])
    placed = cut.select("doc_id", *[F.when(F.size(k) > 0, _located(F.col(k), F.col(f"{k}_gaps"))).alias(k) for k in patterns])

    def scanned(c: Column) -> Column:
        value = F.when(c["value"].rlike(EXAMPLE), _blanked(c["value"], "/_=-", lambda part: part.rlike(EXAMPLE))).otherwise(c["value"])
        return F.struct(c["start"].alias("start"), value.alias("value"), c["before"].alias("before"))

    def suspicious(c: Column) -> Column:
        value, before = c["value"], c["before"]
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
        allowed = before.rlike(ALLOWED_BEFORE)
        for pattern in ALLOWED:
            allowed = allowed | value.rlike(pattern)
        return mixed & ~allowed

    kinds = {
        "assign": F.filter("assign", lambda c: F.length(F.regexp_extract(c["value"], ASSIGN, 2)) >= 12),
        "access": F.col("access"),
        "hex": F.col("hex"),
        "entropy": F.flatten(F.transform(F.filter(F.transform("entropy", scanned), suspicious), lambda c: _entropy_spans(c["value"], c["start"]))),
    }
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def ranked(rank: int, spans: Column) -> Column:
        row = lambda s: F.struct(s["start"].cast("int").alias("start"), F.lit(rank).alias("rank"), s["end"].cast("int").alias("end"))
        return F.coalesce(F.transform(spans, row), none)

    *known, random = [ranked(rank, spans) for rank, spans in enumerate(kinds.values())]
    listed = placed.select("doc_id", F.concat(*known).alias("known"), random.alias("random"))
    inside = lambda r: F.exists("known", lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"]))
    return listed.select("doc_id", F.sort_array(F.concat("known", F.filter("random", lambda r: ~inside(r)))).alias("spans"))

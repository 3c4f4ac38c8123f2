import re
import zlib
from collections import Counter, defaultdict

from inningflow.llm import queries, sharding, urls


def check_shards(found, shards, slack):
    size, slots = Counter(), defaultdict(list)
    for r in found:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(size.values()) / shards
    assert all(abs(size[i] - share) <= slack for i in range(shards))


def test_repeated_rows_are_cut_and_names_may_clash(spark):
    rows = [(7, "the same row")] * 1000 + [(i, f"text {i}") for i in range(48)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, size long, start long, copy_key long")
    found = sharding.assign_shards(docs, 4, rows_per_block=50)
    assert found.columns == [*docs.columns, "shard", "slot"]
    found = found.collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted((*r, 1, 2, 3) for r in rows)
    check_shards(found, 4, 30)


RULES = queries.URL_RULES


def brute_judge(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if c.isascii() else c for c in m[1]) if m else ""
    path = m[2] if m else ""
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.site), default=None)


def test_rules_equal_brute_force(spark, odd):
    addresses = [
        None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/en/12?x=/es/", "https://example.org/es/", "https://badexample.org/es/x",
        "https://a.fr.com/fr/", "https://com/fr/", "https://x.org", "https://x.org?y", "ftp://a.com/de/#z", "x://y://z.org/a\nb", "https://É.COM/fr/é",
    ]
    rows = [(i, a) for i, a in enumerate(addresses * 2)]
    rows += [(r.page_id, r.url) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()
    seen = sorted(((r.page_id, r.host, r.path, r.rule) for r in found), key=str)
    assert seen == sorted(((i, *(b := brute_judge(a))[:2], b[2] and b[2].site) for i, a in rows), key=str)
    verdicts = {r.site: r.verdict for r in RULES}
    assert all(r.verdict == verdicts.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in found)


def test_spelling_decides_where_no_rule_does(spark):
    # made-up addresses: the blocked site's names follow a pattern of their own
    good = [f"https://{a}{b}.good.org/news/{a}" for a in ("city", "river", "school", "garden", "music") for b in ("news", "club", "guide", "museum")]
    bad = [f"https://x{i * 7919 % 9973}zq.spam.com/win{i}/{i}" for i in range(120)]
    rules = [urls.Rule("good.org/", "allow"), urls.Rule("spam.com/", "block")]
    new = [
        "https://rivermuseum.net/news/river", "https://x4242zq.net/win17/17",
        "https://rivermuseum.net/news/river?x4242zq.spam.com/win17/17&x1717zq.spam.com/win42/42", "x4242zq.net/win17/17", "rivermuseum.net/news/river",
    ]
    pages = spark.createDataFrame(list(enumerate(new + good + bad)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge(pages, rules).where("rule is null").collect()}
    assert found == {0: "allow", 1: "block", 2: "block", 3: "block", 4: "allow"}
    assert urls.judge(pages.limit(0), rules).count() == 0


def test_models_give_probabilities_that_sum_to_one():
    model = urls.MarkovModel({"a": 2, "b": 1, "\x02a": 1, "ab": 1, "ba": 1}, 1)
    from math import exp

    assert abs(sum(exp(model.log_likelihood(chr(c))) for c in range(256)) - 1) < 1e-9

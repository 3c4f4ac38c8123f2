import hashlib
import os
from collections import Counter, defaultdict
from pyspark.sql import functions as F

from inningflow.llm import quality, queries

SPACE = " \t\n\x0b\x0c\r"


def brute_measures(text):
    text = text or ""
    words = text.encode().split()
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if line.strip(SPACE):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines), repeated, len(covered)


def test_policies_and_ablations_use_stored_bits(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 2), (5, 4), (6, 6)], "doc_id long, failed long")
    passing = {p.version: [r.doc_id for r in rows.where(quality.passes(F.col("failed"), p)).orderBy("doc_id").collect()] for p in (quality.BASE, quality.STANDARD)}
    assert passing == {"base-1": [1, 5], "standard-1": [1]}
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablations(rows, quality.BASE).collect()}
    assert found == {"few_words": (2, 1), "repeated_windows": (3, 2)}


def brute_lines(rows, min_chars=20, min_documents=3):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop = [len(key(x)) >= min_chars and len(h := holders[key(x)]) >= min_documents and doc_id != max(i for i in h if i is not None) for x in lines]
        kept = "\n".join(x for x, d in zip(lines, drop) if not d)
        out.append((doc_id, len(lines), sum(drop), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_shared_lines_of_a_table_with_odd_rows(spark, odd):
    rows = [tuple(r) for r in queries.documents(spark, odd).select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.shared_line_counts(spark, odd).collect()), key=str) == brute_lines(rows)

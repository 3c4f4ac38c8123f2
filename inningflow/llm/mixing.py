"""Mix sources of documents to target shares of words, repeating or leaving out whole documents.

Each source is entitled to its weight's share of all words, up to a limit of rounds through its
documents; what a limit leaves over goes to the other sources by weight. A source takes full rounds
of its documents, then fits the words still missing as a subset sum. Documents are counted by exact
length, every length gives its proportional number, long documents fill most of the rest, and
bounded-knapsack dynamic programming over the remaining lengths meets what is left to the word
where it can.

The plan only says how many documents of each length are taken. Which ones is decided by a seeded
hash, without ranking more than a few thousand documents in one task, so reruns agree. The driver
sees one row per source, a task the length counts of one source. A null text has no words. Equal
rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST_WORDS = 1 << 16  # fitted by dynamic programming


def n_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...], limit: int) -> dict[str | None, Fraction]:
    """Words per source: shares of all words by weight, none above `limit` times its own words.

    Sources take the weights in turn, in code-point order, null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, found = Fraction(sum(sizes.values())), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > limit * sizes[s]}
        for s in full or open_:
            found[s] = Fraction(limit * sizes[s]) if full else left * weight[s] / total
        left -= sum(found[s] for s in full)
        open_ = open_ - full if full else set()
    return found


def fit(sizes: Iterable[int], counts: Iterable[int], budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come near `budget` without
    passing it: by less than the longest document, and to the word where lengths vary. Lengths are
    distinct and above 0."""
    sizes, counts = np.array(list(sizes), np.int64), np.array(list(counts), np.int64)
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes):
        if left > _LAST_WORDS:
            more = min(int(counts[i] - taken[i]), (left - _LAST_WORDS) // int(sizes[i]))
            taken[i] += more
            left -= more * int(sizes[i])

    # Bundles of 1, 2, 4... documents of a length give every number up to its count. `via` keeps
    # the bundle that first reached a sum, so the way back uses none twice.
    bundles, reached, via = [], np.zeros(left + 1, bool), np.full(left + 1, -1)
    reached[0] = True
    for i in np.argsort(sizes):
        spare, bundle = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while spare > 0 and not reached[left]:
            bundle = min(bundle, spare)
            words = bundle * int(sizes[i])
            new = np.flatnonzero(reached[: left + 1 - words] & ~reached[words:]) + words
            reached[new], via[new] = True, len(bundles)
            bundles.append((i, bundle, words))
            spare, bundle = spare - bundle, bundle * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, bundle, words = bundles[via[at]]
        taken[i] += bundle
        at -= words
    return taken


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), limit: int = 3, seed: int = 42, rows_per_block: int = 5_000) -> DataFrame:
    """`docs` as (doc, size, source_size, target, taken): the row, its words, its source's words and
    target, and the words that the mix takes from it, repeats counted.

    `docs` needs doc_id, source and text.
    """
    rows = docs.select(F.struct("*").alias("doc"), n_words(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"))
    rows = rows.select("doc", "size", F.col("doc.source").alias("source"), (F.shiftrightunsigned("place", 32) / F.lit(2.0**32)).alias("place"))
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sizes = {r.source: r.words for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    aims = targets(sizes, weights, limit)

    def plan(own: pd.DataFrame) -> pd.DataFrame:
        source = own["source"].iloc[0]
        source = None if pd.isna(source) else source
        words, aim = sizes[source], aims[source]
        rounds = int(aim / words) if words else 0
        filled = own["size"] > 0
        extra = np.zeros(len(own), np.int64)
        extra[filled] = fit(own["size"][filled], own["n"][filled], round(aim) - rounds * words)
        return own.assign(source_size=words, target=float(aim), rounds=rounds, extra=extra)

    chosen = lengths.groupBy("source").applyInPandas(plan, "source string, size long, n long, source_size long, target double, rounds long, extra long").checkpoint()
    chosen = chosen.select(F.col("source").alias("source_"), F.col("size").alias("size_"), "n", "source_size", "target", "rounds", "extra")
    same = F.col("source").eqNullSafe(F.col("source_")) & (F.col("size") == F.col("size_"))
    block = F.floor(F.col("place") * F.ceil(F.col("n") / rows_per_block))
    dealt = rows.join(chosen, same).withColumn("block", block)

    # Documents of one source and length are numbered by place: block by block, then inside a block.
    group = ["source", "size"]
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy(*group, "block").agg(F.count("*").alias("c")).select(
        F.col("source").alias("source_"), F.col("size").alias("size_"), F.col("block").alias("block_"), F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("before"),
    )
    numbered = dealt.drop("source_", "size_").withColumn("number", F.row_number().over(Window.partitionBy(*group, "block").orderBy("place")))
    out = numbered.join(blocks, same & (F.col("block") == F.col("block_")))
    times = F.col("rounds") + (F.col("before") + F.col("number") <= F.col("extra")).cast("long")
    return out.select("doc", "size", "source_size", "target", (F.col("size") * times).alias("taken"))

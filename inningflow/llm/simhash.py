"""Near-duplicate documents by SimHash: fingerprints, a binary-trie self-join, components.

A fingerprint has one bit per bit position of the shingles' 64-bit hashes, set where more
than half the shingles have it set. Two documents are linked when their fingerprints differ
in at most `max_bits` bits, and a group is everything reachable over links.

The join never compares all pairs. Fingerprints that differ in at most k bits agree on at
least one of k + 1 segments, so each distinct fingerprint is dealt to k + 1 buckets, with the
shared segment rotated to the front. Inside a bucket the fingerprints form a binary trie
(a sorted array whose nodes are ranges); pairs of nodes are walked down together, and a pair
is dropped as soon as its differing bits exceed the budget. A bucket returns a spanning
forest of its links, never more rows than it received, so thousands of near copies don't
turn into millions of pairs.

Documents without text (null, empty or only white space) have fingerprint zero and are
linked like any others. Repeated rows and repeated ids are kept, one result row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningflow.llm.components import connected_components

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 65_536
_NODE_PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    left = total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    while left:
        n = min(left, _SHINGLES_AT_ONCE)
        part = np.fromiter(hashes, "<u8", n)
        ones += np.unpackbits(part.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        left -= n
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprint(text: Column, shingle_words: int) -> Column:
    """Column of fingerprints (long) of a text column."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return prints(text.cast("binary"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of max_bits + 1 segments covering 64 bits, from the top bit down."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i]; every label ends at the smallest index of its group."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (above := label[label]).tobytes() != label.tobytes():
            label = above


def trie_links(keys: np.ndarray, starts: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Group sorted distinct keys by walking pairs of trie nodes.

    `starts` opens a bucket each; keys of a bucket share their first `depth` bits. Returns for
    every key the index of the smallest key it is connected to inside its bucket.
    """
    label = np.arange(len(keys))
    ends = np.append(starts[1:], len(keys))
    wide = ends - starts > 1
    lo, hi = starts[wide], ends[wide]
    stack = [(depth, lo, hi, lo, hi, np.zeros(len(lo), np.int8))] if len(lo) else []
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, lo1, hi1, lo2, hi2, off = stack.pop()
        if len(off) > _NODE_PAIRS_AT_ONCE:
            half = len(off) // 2
            stack += [(bit, *(x[s] for x in (lo1, hi1, lo2, hi2, off))) for s in (slice(half, None), slice(half))]
            continue
        if bit == 64:
            label = _merge(label, lo1, lo2)
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((keys >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)))
        count = ones[bit]
        mid1, mid2 = hi1 - (count[hi1] - count[lo1]), hi2 - (count[hi2] - count[lo2])
        apart = lo1 != lo2
        steps = [
            (lo1, mid1, lo2, mid2, off, None),
            (mid1, hi1, mid2, hi2, off, None),
            (lo1, mid1, mid2, hi2, off + 1, None),
            (mid1, hi1, lo2, mid2, off + 1, apart),
        ]
        kept = []
        for a, b, c, d, e, also in steps:
            alive = (b > a) & (d > c) & (e <= max_bits) & ((a != c) | (b - a > 1))
            alive = alive if also is None else alive & also
            kept.append([x[alive] for x in (a, b, c, d, e)])
        merged = [np.concatenate(x) for x in zip(*kept)]
        if len(merged[0]):
            stack.append((bit + 1, *merged))
    return label


def similar_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_bits` bits.

    `prints` has one long column `fp`. The links form a spanning forest per bucket: two
    fingerprints are connected over the result exactly if a chain of close ones joins them.
    """
    segments = _segments(max_bits)
    turned = [
        F.struct(
            F.lit(i).alias("turn"),
            (F.shiftleft("fp", start).bitwiseOR(F.shiftrightunsigned("fp", 64 - start)) if start else F.col("fp")).alias("key"),
            F.shiftrightunsigned(F.shiftleft("fp", start), 64 - width).alias("segment"),
        )
        for i, (start, width) in enumerate(segments)
    ]

    def groups(tables: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Whole buckets of the sorted partition, a batch's worth at a time."""
        held: list[np.ndarray] = [np.empty(0, np.int64)] * 3
        for batch in tables:
            held = [np.concatenate((h, batch.column(i).to_numpy(zero_copy_only=False))) for i, h in enumerate(held)]
            if not len(held[0]):
                continue
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
            cut = int(np.argmax(last))
            if cut:
                yield tuple(h[:cut] for h in held)
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield tuple(held)

    def join(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, segment, key in groups(tables):
            for t in np.unique(turn):
                start, width = segments[t]
                own = turn == t
                keys, buckets = key[own].view(np.uint64), segment[own]
                order = np.argsort(keys, kind="stable")
                keys, buckets = keys[order], buckets[order]
                starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
                label = trie_links(keys, starts, width, max_bits)
                linked = np.flatnonzero(label != np.arange(len(keys)))
                back = (keys >> np.uint64(start)) | (keys << np.uint64(64 - start)) if start else keys
                yield pa.RecordBatch.from_arrays([pa.array(back[linked].view(np.int64)), pa.array(back[label[linked]].view(np.int64))], names=["a", "b"])

    return (
        prints.select("fp").distinct()
        .select(F.explode(F.array(*turned)).alias("t")).select("t.turn", "t.segment", "t.key")
        .repartition("turn", "segment").sortWithinPartitions("turn", "segment")
        .mapInArrow(join, "a long, b long")
    )


def _parts(prints: DataFrame, max_bits: int) -> DataFrame:
    """Rows (fp, first_id, part): each distinct fingerprint's smallest doc_id, and its group, which
    is named by one of its fingerprints."""
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(similar_links(classes, max_bits))
    return classes.join(parts, classes.fp == parts.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("part")).checkpoint()


def duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of `docs`: doc_id, fp (long), part and component_id.

    `part` names the group by one of its fingerprints. component_id is the smallest doc_id of the
    group; rows without an id join groups but don't name them, so it is null only where no row of
    the group has an id. The groups are written before the rows are joined, so that Spark can split
    a fingerprint that very many documents share over several tasks.
    """
    prints = docs.select("doc_id", with_fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    named = _parts(prints, max_bits)
    names = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(names, "part").checkpoint(), "fp").select("doc_id", "fp", "part", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group: the smallest doc_id, ids before nulls.

    Rows that share a kept id are told apart by fingerprint, then by a hash of the text; of rows
    that agree in all three, repeats of one document, one stays. Each text is read for its
    fingerprint once.
    """
    body = F.xxhash64("text")
    prints = docs.select("doc_id", body.alias("body"), with_fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "fp", "body")).alias("best")
    best = prints.groupBy("fp").agg(first).join(_parts(prints, max_bits).select("fp", "part"), "fp").groupBy("part").agg(F.min("best").alias("best"))
    keys = best.select(F.col("best.doc_id").alias("keep_id"), F.col("best.body").alias("keep_body"))
    whole = docs.select(F.struct("*").alias("doc"), body.alias("body"))
    kept = whole.join(keys, F.col("doc.doc_id").eqNullSafe(F.col("keep_id")) & (F.col("body") == F.col("keep_body")), "left_semi")
    return kept.groupBy(F.col("doc.doc_id").alias("keep_id"), "body").agg(F.first("doc").alias("doc")).select("doc.*")

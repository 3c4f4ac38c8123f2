"""Deal documents into shards of near equal size by a histogram sort.

Rows are ordered by a 64-bit hash of the text, then by a hash of id and text, then by a number
that tells apart large groups of repeated rows. The boundaries
between shards are found without sorting: each round counts the exact bytes below candidate
keys across all partitions and narrows every boundary to the gap between two candidates, until
it is within tolerance of its target or the gap holds one key. Only then are rows exchanged,
once. What the driver sees is one count per candidate, whatever the size of the table.

Equal texts share the first key, so they land in one shard unless their group is larger than
the tolerance; such a group is cut by the second key, and repeated rows (same id and text) by
the third. Columns of any name may be present; `shard` and `slot` are replaced. A null text has
no bytes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PROBES = 256
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _below(rows: DataFrame, key: str, probes: list[int]) -> list[tuple[int, int]]:
    """Bytes and rows whose key is below each of the ascending probes."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, n = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for b in batches:
            slot = np.searchsorted(edges, b.column(0).to_numpy(), side="right")
            np.add.at(sizes, slot, b.column(1).to_numpy())
            n += np.bincount(slot, minlength=len(n))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sizes[at]), pa.array(n[at])], names=["slot", "size", "n"])

    counted = rows.select(key, "size").mapInArrow(count, "slot long, size long, n long")
    total = np.zeros((len(edges) + 1, 2), np.int64)
    for slot, size, n in counted.groupBy("slot").agg(F.sum("size"), F.sum("n")).collect():  # a row per probe at most
        total[slot] = size, n
    return [tuple(x) for x in np.cumsum(total, axis=0)[:-1].tolist()]


@dataclass(frozen=True)
class _Gap:
    """Two candidate keys around a boundary, with the bytes and rows below each."""

    low: int
    low_bytes: int
    low_rows: int
    high: int
    high_bytes: int
    high_rows: int

    def miss(self, target: int) -> int:
        return min(target - self.low_bytes, self.high_bytes - target)

    def nearer(self, target: int) -> int:
        return self.low if target - self.low_bytes <= self.high_bytes - target else self.high

    def narrowed(self, target: int, probes: list[int], below: list[tuple[int, int]]) -> _Gap:
        first, last = bisect_right(probes, self.low), bisect_left(probes, self.high)
        at = bisect_right(below, target, first, last, key=lambda x: x[0])
        low = (probes[at - 1], *below[at - 1]) if at > first else (self.low, self.low_bytes, self.low_rows)
        high = (probes[at], *below[at]) if at < last else (self.high, self.high_bytes, self.high_rows)
        return _Gap(*low, *high)


def boundaries(rows: DataFrame, key: str, targets: list[int], tolerance: int) -> list[_Gap]:
    """Narrow a gap around each target number of bytes, in rounds over all rows.

    A gap is done when one of its ends is within tolerance, or it holds one row or one key.
    """
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    gaps = [_Gap(_LOWEST, 0, 0, _HIGHEST, total, n) for _ in targets]
    while True:
        wide = {i for i, (g, t) in enumerate(zip(gaps, targets)) if g.miss(t) > tolerance and g.high - g.low > 1 and g.high_rows - g.low_rows > 1}
        if not wide:
            return gaps
        probes = sorted({g.low + (g.high - g.low) * k // _PROBES for g in (gaps[i] for i in wide) for k in range(1, _PROBES)} - {_LOWEST})
        below = _below(rows, key, probes)
        gaps = [g.narrowed(t, probes, below) if i in wide else g for i, (g, t) in enumerate(zip(gaps, targets))]


_KEYS = ("text_key", "row_key", "copy_key")


def _past(rows: DataFrame, keys: tuple[str, ...], gap: _Gap, target: int, slack: int) -> Column:
    """Whether a row lies past the boundary in `gap`, looked for in one group of equal keys if need be."""
    key = F.col(keys[0])
    if gap.miss(target) <= slack or gap.high_rows - gap.low_rows <= 1 or len(keys) == 1:
        return key >= gap.nearer(target)
    group, rest = rows.where(key == gap.low), target - gap.low_bytes
    inner = boundaries(group, keys[1], [rest], slack)[0]
    return (key > gap.low) | ((key == gap.low) & _past(group, keys[1:], inner, rest, slack))


def _numbered_copies(keyed: DataFrame, sizes: DataFrame, slack: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a copy_key: a number per row in groups of repeated rows above `slack` bytes, else 0.

    There are fewer such groups than shards / tolerance, so their keys are broadcast. Their rows are
    written with their numbers, which therefore stay the same if a task runs again.
    """
    groups = sizes.groupBy("row_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = groups.where((F.col("bytes") > slack) & (F.col("n") > 1)).select("row_key").checkpoint()
    single = F.lit(0).cast("long").alias("copy_key")
    if large.isEmpty():
        return keyed.select("*", single), sizes.select("*", single)
    apart = lambda rows, how: rows.join(F.broadcast(large), "row_key", how)
    copies = apart(keyed, "left_semi").select("*", F.xxhash64(F.monotonically_increasing_id()).alias("copy_key")).checkpoint()
    with_copies = lambda rows: apart(rows, "left_anti").select("*", single).unionByName(copies.select(*rows.columns, "copy_key"))
    return with_copies(keyed), with_copies(sizes)


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.001, rows_per_block: int = 5_000) -> DataFrame:
    """`docs` with two more columns: shard (int) and slot (long).

    Every shard gets total / shards bytes, give or take `tolerance` of that or one row. Slots
    number a shard's rows from 0 without gaps; they are counted in blocks of about
    `rows_per_block` rows dealt by hash, so no task numbers a whole shard.
    """
    own = {f"c{i}": c for i, c in enumerate(docs.columns)}  # no name of the table can clash with a helper
    doc_id, text = (F.col(f"c{docs.columns.index(c)}") for c in ("doc_id", "text"))
    keyed = docs.toDF(*own).select("*", row_size(text).alias("size"), F.xxhash64(text).alias("text_key"), F.xxhash64(doc_id, text).alias("row_key"))
    sizes = keyed.select("size", "text_key", "row_key").checkpoint()
    total, n = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    slack = int(total / shards * tolerance)
    keyed, sizes = _numbered_copies(keyed, sizes, slack)

    targets = [total * i // shards for i in range(1, shards)]
    shard = F.lit(0)
    for gap, target in zip(boundaries(sizes, "text_key", targets, slack), targets):
        shard = shard + _past(sizes, _KEYS, gap, target, slack).cast("int")

    blocks = n // (shards * rows_per_block) + 1
    place = {"shard": shard, "block": F.pmod(F.xxhash64("row_key", "copy_key"), F.lit(blocks))}
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = sizes.withColumns(place).groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*_KEYS))
    numbered = keyed.withColumns(place).withColumn("number", number).join(starts, ["shard", "block"])
    kept = [F.col(c).alias(name) for c, name in own.items() if name not in ("shard", "slot")]
    return numbered.select(*kept, "shard", (F.col("start") + F.col("number") - 1).alias("slot"))

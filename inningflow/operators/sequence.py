"""Landing-order numbers (`ingest_seq`) for rows appended to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def append_sequence(
    batch: DataFrame,
    base: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | None = None,
    name: str = "ingest_seq",
) -> DataFrame:
    """Number `batch` rows base+1, base+2, ... in `order_cols` order, without a global sort.

    `base` is a one-row frame with column `base` (the largest number already used). Rows are
    ranked inside groups of `group_cols` (default: every order column but the last), and each
    group is offset by the row counts of the groups before it. Only the per-group count table,
    one row per group, is ordered as a whole. `order_cols` must order rows totally.
    """
    groups = group_cols if group_cols is not None else order_cols[:-1]
    if not groups:
        within = Window.orderBy(*order_cols)
        ranked = batch.withColumn("_rn", F.row_number().over(within))
        offsets = None
    else:
        rest = [c for c in order_cols if c not in groups] or order_cols
        within = Window.partitionBy(*groups).orderBy(*rest)
        ranked = batch.withColumn("_rn", F.row_number().over(within))
        counts = batch.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(*groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if offsets is not None:
        ranked = ranked.join(offsets, groups, "left")
    else:
        ranked = ranked.withColumn("_offset", F.lit(0))
    numbered = ranked.crossJoin(F.broadcast(base.select(F.col("base").cast("bigint").alias("_base"))))
    return numbered.withColumn(name, F.col("_base") + F.col("_offset") + F.col("_rn")).drop(
        "_rn", "_offset", "_base"
    )

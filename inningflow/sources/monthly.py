"""Tables kept in one folder per month, so that an update rewrites only the months it touches."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inningflow.sources import fs


def month(date: Column) -> Column:
    """The month a date belongs to, as text; rows without a date have a folder of their own."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


class MonthlyTable:
    """A table with a `game_date`, rewritten month by month.

    A commit is one small file that names the folder of every month and the last micro-batch
    applied, so the rows and the progress of a stream change together: a stop before the commit
    leaves the table as it was, and a batch that comes again after it is skipped. Months that a
    commit doesn't touch keep their folders. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        known = fs.latest_marker(spark, os.path.join(path, "_commits"))
        self.exists = known is not None
        self.state = json.loads(known) if known else {"batch": -1, "months": {}}

    def applied(self, batch_id: int) -> bool:
        return batch_id <= self.state["batch"]

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The rows of the given months, or of all."""
        folders = [f for m, f in self.state["months"].items() if months is None or m in months]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, months: list[str] | None = None, batch_id: int = -1) -> None:
        """Let `rows` take the place of the given months (default: of the whole table)."""
        version = os.path.join(self.path, fs.unique_name())
        placed = rows.select(*self.schema.names, month(F.col("game_date")).alias("month"))
        placed.hint("rebalance", "month").write.partitionBy("month").parquet(version)
        written = {n.split("=")[1]: f"{version}/{n}" for n in fs.list_names(self.spark, version) if n.startswith("month=")}
        kept = {} if months is None else {m: f for m, f in self.state["months"].items() if m not in months}
        self.state = {"batch": batch_id, "months": kept | written}
        fs.create_marker(self.spark, os.path.join(self.path, "_commits", fs.unique_name()), json.dumps(self.state))
        self.exists = True


def months_of(rows: DataFrame, months: Column) -> list[str]:
    """The distinct months in an array column: a few short texts, whatever the number of rows."""
    return sorted(r[0] for r in rows.select(F.explode(months)).distinct().collect())

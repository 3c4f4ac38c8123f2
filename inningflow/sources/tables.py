"""Reading the landed and stored tables of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from inningflow.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables (`<name>.parquet`)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its fixed schema; columns bind by name, so stored column order is free."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """As read_table, but a table that was never written reads as empty."""
    try:
        df = read_table(spark, tables_dir, name)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schemas.TABLES[name])


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over `spark.inningflow.parsePartitions` partitions before they are parsed.

    Unset, as for landed folders of many files, rows are parsed where they are read. Set it
    where a table is one large file that would otherwise be parsed by one task.
    """
    partitions = df.sparkSession.conf.get("spark.inningflow.parsePartitions", None)
    return df.repartition(int(partitions)) if partitions else df

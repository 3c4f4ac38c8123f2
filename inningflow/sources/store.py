"""Where jobs keep what they produce: tables, quarantines, models and stream checkpoints.

Everything lives under the shared folder the cluster names in `spark.checkpoint.dir`, in a
sub-folder per input table folder, so several datasets never mix. A table is written as a
new version folder and becomes current only when a commit marker naming it is created
after the write has finished, so a failed job leaves the previous version readable.
Nothing is deleted or overwritten: old versions stay until an operator removes them.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from inningflow.sources import fs

_COMMITS = "_commits"


class MissingWorkDir(RuntimeError):
    """Raised when the session names no shared folder to keep job output in."""


def work_root(spark: SparkSession) -> str:
    """The shared job folder: `spark.checkpoint.dir` as the session sets it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingWorkDir("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for everything derived from one table folder."""
    whole = tables_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", tables_dir) else os.path.abspath(tables_dir)
    tag = hashlib.sha1(whole.encode()).hexdigest()[:12]
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(os.path.normpath(tables_dir)))
    return os.path.join(work_root(spark), "inningflow", f"{name}-{tag}")


def location(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return os.path.join(dataset_root(spark, tables_dir), *parts)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the table at `path`, or None."""
    name = fs.latest_marker(spark, os.path.join(path, _COMMITS))
    return os.path.join(path, name) if name else None


def commit(spark: SparkSession, path: str, version: str) -> None:
    """Make `version` (a folder under `path`) the current version."""
    fs.create_marker(spark, os.path.join(path, _COMMITS, fs.unique_name()), os.path.basename(version))


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write `df` as a new version of the table at `path`, then make it current.

    Returns the version folder. Readers of `path` keep seeing the old version until the
    new one is complete.
    """
    spark = df.sparkSession
    version = os.path.join(path, f"v-{fs.unique_name()}")
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("error").parquet(version)
    commit(spark, path, version)
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Current version of a table written with write_table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    return spark.read.parquet(version)


def exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def write_and_reload(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write `df` as the current version at `path` and return a scan of what was written.

    Reading the written table back cuts the lineage, so later stages and the caller's
    action start from stored files instead of recomputing the plan.
    """
    version = write_table(df, path, partitions)
    return df.sparkSession.read.parquet(version)

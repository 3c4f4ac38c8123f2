"""Shared pieces of the file-stream jobs.

A landed table is read as a stream of the Parquet files that appear in its folder. Each
job keeps its checkpoint and its output under the dataset's job folder. Output written
from `foreachBatch` goes to a fresh attempt folder and counts only once a marker named
after the micro-batch id commits it; a batch replayed after a restart finds its marker and
is skipped, so nothing is counted twice and nothing is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from inningflow.sources import fs, schemas, store
from inningflow.sources.tables import table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files of table `name` as they land in `tables_dir`.

    A table is either a folder `<name>.parquet/` of files (the usual landing layout) or a
    single file `<name>.parquet` in `tables_dir`. A micro-batch takes up to
    `files_per_batch` new files, so a scheduled run over a day's landings merges them in a
    few batches rather than one per file.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    folder = table_path(tables_dir, name)
    if fs.is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    return store.location(spark, tables_dir, "streams", job)


def checkpoint(spark: SparkSession, tables_dir: str, job: str) -> str:
    return os.path.join(stream_root(spark, tables_dir, job), "checkpoint")


def _batch_marker(path: str, batch_id: int) -> str:
    return os.path.join(path, "_batches", f"{batch_id:020d}")


def applied(spark: SparkSession, path: str, batch_id: int) -> bool:
    """True when this micro-batch was already committed to the output at `path`."""
    return fs.exists(spark, _batch_marker(path, batch_id))


def mark_applied(spark: SparkSession, path: str, batch_id: int, content: str = "") -> None:
    fs.create_marker(spark, _batch_marker(path, batch_id), content)


def write_attempt(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one micro-batch's rows to a new attempt folder under `path`; returns it."""
    attempt = os.path.join(path, f"batch={batch_id:020d}", fs.unique_name())
    df.write.mode("error").parquet(attempt)
    return attempt


def read_committed(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed micro-batch outputs under `path`, one attempt per batch."""
    folder = os.path.join(path, "_batches")
    attempts = [fs.read_marker(spark, os.path.join(folder, n)) for n in sorted(fs.list_names(spark, folder))]
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*attempts)


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return store.read_current(spark, path)
    except FileNotFoundError:
        return None


def run_available(writer) -> None:
    """Process everything that has landed, then stop (a scheduled incremental run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc

"""Small-file operations on the cluster file system (HDFS, object stores or local), through
Hadoop's FileSystem API. Used for commit markers; nothing here ever deletes or overwrites."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of `folder`; empty when it does not exist."""
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def unique_name() -> str:
    """A name that sorts after every name made earlier by this function."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def create_marker(spark: SparkSession, path: str, content: str = "") -> bool:
    """Create a small file at `path` holding `content`; False when it already exists."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    return True


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def latest_marker(spark: SparkSession, folder: str) -> str | None:
    """Content of the newest marker in `folder`, or None."""
    names = sorted(list_names(spark, folder))
    return read_marker(spark, f"{folder}/{names[-1]}") if names else None

"""Stage bookkeeping for multi-stage runs.

Each stage writes a new version of its table (or model) and then records that version in
the run's manifest. Later stages read exactly the versions this run recorded, so a failed
stage stops the run without any later stage reading older output, earlier tables stay
intact, and calling an unfinished run again resumes at the first stage without a record. A
run that was finished starts afresh.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from inningflow.sources import fs, store


class StageRun:
    def __init__(self, spark: SparkSession, tables_dir: str, run_name: str):
        self.spark = spark
        self.tables_dir = tables_dir
        attempts = store.location(spark, tables_dir, "runs", run_name)
        last = max(fs.list_names(spark, attempts), default=None)
        if last is None or fs.exists(spark, os.path.join(attempts, last, "finished")):
            last = fs.unique_name()
        self.root = os.path.join(attempts, last)

    def finish(self) -> None:
        """Mark the run as finished, so that the next call does not reuse its stages."""
        fs.create_marker(self.spark, os.path.join(self.root, "finished"))

    def _record_path(self, stage: str) -> str:
        return os.path.join(self.root, stage)

    def recorded(self, stage: str) -> str | None:
        """Version folder a finished stage produced, or None."""
        return fs.latest_marker(self.spark, self._record_path(stage))

    def _record(self, stage: str, version: str) -> None:
        fs.create_marker(self.spark, os.path.join(self._record_path(stage), fs.unique_name()), version)

    def table(self, stage: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Run a table stage (or reuse its recorded output) and return a scan of its version."""
        version = self.recorded(stage)
        if version is None:
            version = store.write_table(build(), store.location(self.spark, self.tables_dir, "tables", table))
            self._record(stage, version)
        return self.spark.read.parquet(version)

    def artifact(self, stage: str, save: Callable[[], str]) -> str:
        """Run a stage that saves something else (a model); returns its recorded version."""
        version = self.recorded(stage)
        if version is None:
            version = save()
            self._record(stage, version)
        return version

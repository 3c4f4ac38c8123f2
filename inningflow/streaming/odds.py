"""Stream over landed odds responses: keep the stored odds table current."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.operators.markets import pick_book_lines
from inningflow.operators.odds_lines import ODDS_COLUMNS, ODDS_KEY, last_per_key
from inningflow.sources.monthly import MonthlyTable, month, months_of
from inningflow.sources.odds_feed import rejected_payloads
from inningflow.sources.tables import read_table
from inningflow.streaming.common import (
    checkpoint,
    read_stream,
    run_available,
    stream_root,
    write_attempt,
)

ORDER = ["_src", "_s", "_payload_id", "_event_pos", "ingest_seq"]


def refresh_odds_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Keep the odds table current as responses land: per exact matchup the newest line wins.

    Stored lines come first (in ingest_seq order), then every preferred-book line of every
    response, ordered by the response's time (snapshot, else fetch), payload id and event
    position. Each micro-batch merges its lines into the months they belong to, by keeping the
    last line per key, and leaves the other months as they are. The merge is order-free, so batch
    boundaries, arrival order, duplicate landings and restarts do not change the table.
    Unparseable bodies are recorded per batch.
    """
    root = stream_root(spark, tables_dir, "refreshed_odds")
    books = read_table(spark, tables_dir, "bookmakers")
    stored = read_table(spark, tables_dir, "odds_lines").select(
        *ODDS_COLUMNS,
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("_s"),
        F.lit(None).cast("bigint").alias("_payload_id"),
        F.lit(None).cast("int").alias("_event_pos"),
    )
    table = MonthlyTable(spark, os.path.join(root, "odds_lines"), stored.schema)
    if not table.exists:
        table.replace(last_per_key(stored, ODDS_KEY, ORDER))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.applied(batch_id):
            return
        write_attempt(rejected_payloads(batch), os.path.join(root, "rejects"), batch_id)
        times = batch.select("payload_id", F.coalesce("snapshot_at", "fetched_at").alias("_s"))
        lines = pick_book_lines(batch, books).join(times, "payload_id")
        candidates = lines.select(
            F.lit(None).cast("bigint").alias("ingest_seq"),
            *ODDS_COLUMNS[1:],
            F.lit(1).alias("_src"),
            "_s",
            F.col("payload_id").alias("_payload_id"),
            F.col("event_pos").alias("_event_pos"),
        )
        landed = spark.read.schema(table.schema).parquet(write_attempt(candidates, os.path.join(root, "lines"), batch_id))
        touched = months_of(landed, F.array(month(F.col("game_date"))))
        table.replace(last_per_key(table.read(touched).unionByName(landed), ODDS_KEY, ORDER), touched, batch_id)

    run_available(
        read_stream(spark, tables_dir, "odds_payloads", files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint(spark, tables_dir, "refreshed_odds"))
    )
    return table.read().select(*ODDS_COLUMNS[1:])

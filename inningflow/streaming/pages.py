"""Streams over landed web pages: prop quotes, the game table refresh and the live day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inningflow.config import SEASON
from inningflow.functions.numbers import yrfi_flag
from inningflow.operators.games import MATCHUP, type_games
from inningflow.operators.odds_lines import last_per_key
from inningflow.plans.games import GAME_COLUMNS
from inningflow.sources import fs, schemas, store
from inningflow.sources.boxscore_pages import accepted, parse_pages
from inningflow.sources.monthly import MonthlyTable, month, months_of
from inningflow.sources.prop_pages import extract_prop_quotes
from inningflow.sources.tables import read_table
from inningflow.streaming.common import (
    applied,
    checkpoint,
    mark_applied,
    read_committed,
    read_state,
    read_stream,
    run_available,
    stream_root,
    write_attempt,
)


def prop_quotes_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Parse prop pages as they land and append their first-inning quotes to the prop quotes
    table. Each micro-batch's quotes are committed under its batch id, so a replay after a
    restart is skipped and no page is counted twice. Returns the whole table."""
    root = stream_root(spark, tables_dir, "prop_quotes")
    out = os.path.join(root, "quotes")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if applied(spark, out, batch_id):
            return
        attempt = write_attempt(extract_prop_quotes(batch), out, batch_id)
        mark_applied(spark, out, batch_id, attempt)

    run_available(
        read_stream(spark, tables_dir, "prop_pages", files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint(spark, tables_dir, "prop_quotes"))
    )
    schema = extract_prop_quotes(spark.createDataFrame([], schemas.PROP_PAGES)).schema
    return read_committed(spark, out, schema)


PAGE_GAME = ["game_date", "away_team", "home_team", "away_record", "home_record", "away_score", "home_score", "away_1st", "home_1st"]
REFRESHED = "game_id long, game_date date, away_team string, home_team string, away_record string, home_record string, away_score int, home_score int, away_1st int, home_1st int, ingest_seq long, from_page boolean, replaced boolean"


def merge_games(kept: DataFrame, changed: DataFrame) -> DataFrame:
    """Months of the refreshed game table after some games' newest pages changed.

    `kept` are the months' rows so far, `changed` the changed games as they are now. A stored game
    whose matchup a page covers is marked `replaced`, not removed: it counts again if that page's
    game moves to another date.
    """
    ids = changed.select(F.col("game_id").alias("changed_id"))
    others = kept.filter("from_page").join(ids, F.col("game_id").eqNullSafe(F.col("changed_id")), "left_anti")
    pages = others.unionByName(changed)
    covered = pages.select(*MATCHUP, F.lit(True).alias("covered")).distinct()
    stored = kept.filter("not from_page").join(covered, MATCHUP, "left").withColumn("replaced", F.col("covered").isNotNull())
    return pages.unionByName(stored.drop("covered"))


def refresh_boxscores_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Keep the game table current from box score pages as they land, corrections of any age
    included.

    The first stream parses each page once and appends it to the parsed pages, with rejected ones in
    a quarantine folder of their own. The second holds each game's newest page in its checkpointed
    state, with the months that the game's pages have named; a micro-batch rewrites only those months
    of the game table. The newest page wins in any order, so batch boundaries and restarts do not
    change the result. The table starts from the stored games of the first run.
    """
    root = stream_root(spark, tables_dir, "refreshed_games")
    parsed_path = os.path.join(root, "parsed")
    parsed = parse_pages(read_stream(spark, tables_dir, "boxscore_pages", files_per_batch)).withColumn("quarantined", F.col("n_team_names") < 2)
    run_available(
        parsed.writeStream.format("parquet").partitionBy("quarantined").option("path", parsed_path)
        .option("checkpointLocation", os.path.join(root, "checkpoint-pages"))
    )

    games = MonthlyTable(spark, os.path.join(root, "games"), StructType.fromDDL(REFRESHED))
    if not games.exists:
        existing = type_games(read_table(spark, tables_dir, "boxscores"))
        games.replace(existing.withColumns({"from_page": F.lit(False), "replaced": F.lit(False)}))
    base = games.read().filter("not from_page").agg(F.coalesce(F.max("ingest_seq"), F.lit(0))).first()[0]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if games.applied(batch_id):
            return
        changed = spark.read.schema(batch.schema).parquet(write_attempt(batch, os.path.join(root, "changes"), batch_id))
        rows = changed.select(
            "game_id", *[f"page.{c}" for c in PAGE_GAME], (F.coalesce("game_id", F.lit(0)) + base + 1).alias("ingest_seq"),
            F.lit(True).alias("from_page"), F.lit(False).alias("replaced"),
        )
        touched = months_of(changed, F.col("months"))
        games.replace(merge_games(games.read(touched), rows), touched, batch_id)

    if fs.is_dir(spark, parsed_path):
        landed = spark.readStream.schema(parsed.schema).option("maxFilesPerTrigger", files_per_batch).parquet(parsed_path)
        page = F.struct("fetched_at", "page_id", F.col("requested_date").alias("game_date"), *PAGE_GAME[1:])
        newest = landed.filter("not quarantined").groupBy("game_id").agg(F.max(page).alias("page"), F.collect_set(month(F.col("requested_date"))).alias("months"))
        run_available(newest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", os.path.join(root, "checkpoint-games")))
    table = games.read().filter("not replaced").withColumn("yrfi", yrfi_flag("away_1st", "home_1st"))
    played = F.col("away_score").isNotNull() & F.col("home_score").isNotNull()
    return table.withColumn("is_played", played).select(*[c for c in GAME_COLUMNS if c not in ("away_record", "home_record")])


def _decision() -> Column:
    """1 if a page's first-inning cells show a run, 0 if the inning ended without one, else null."""
    digits, above_zero = (lambda c: F.col(c).rlike("^[0-9]+$")), (lambda c: F.col(c).rlike("^[0-9]*[1-9][0-9]*$"))
    run = above_zero("away_cell") | above_zero("home_cell")
    return F.when(run, 1).when(digits("away_cell") & digits("home_cell"), 0)


SETTLED = ["game_id", "game_date", "away_team", "home_team", "settled_at", "yrfi", "reversed"]


def live_first_inning_settlement(spark: SparkSession, tables_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Settle first-inning predictions as games are played: when each game's first inning was decided.

    The checkpointed stream state holds each game's earliest and latest page that shows a decided
    first inning. A micro-batch appends the games that it settled or reversed to a log and rewrites
    nothing; a game's last entry stands. A page with a half inning still to play can decide for a
    run, never against one. Predictions are joined by date and exact names.
    """
    root = stream_root(spark, tables_dir, "first_inning_settlement")
    log = os.path.join(root, "log")
    pages = parse_pages(read_stream(spark, tables_dir, "boxscore_pages", files_per_batch)).filter(F.col("n_team_names") >= 2)
    decided = pages.withColumn("run", _decision()).filter(F.col("run").isNotNull())
    page = F.struct("fetched_at", "page_id", "run", "requested_date", "away_team", "home_team")
    games = decided.groupBy("game_id").agg(F.min(page).alias("first"), F.max(page).alias("last")).select(
        "game_id", F.col("first.requested_date").alias("game_date"), "first.away_team", "first.home_team", F.col("first.fetched_at").alias("settled_at"),
        F.col("first.run").alias("yrfi"), (F.col("first.run") != F.col("last.run")).alias("reversed"),
    )
    schema = f"batch bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in games.schema.fields)}"

    def standing() -> DataFrame:
        return last_per_key(read_committed(spark, log, schema), ["game_id"], ["batch"]).select(*SETTLED)

    def emit(changed: DataFrame, batch_id: int) -> None:
        if applied(spark, log, batch_id):
            return
        news = changed.select(*SETTLED).exceptAll(standing().join(changed.select("game_id"), "game_id", "left_semi").select(*SETTLED))
        mark_applied(spark, log, batch_id, write_attempt(news.select(F.lit(batch_id).cast("long").alias("batch"), *SETTLED), log, batch_id))

    run_available(
        games.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint(spark, tables_dir, "first_inning_settlement"))
    )
    picks = read_table(spark, tables_dir, "yrfi_picks").groupBy(*MATCHUP).agg(F.max("yrfi_prob").alias("yrfi_prob"), F.lit(True).alias("picked"))
    hit = (F.col("yrfi_prob") >= 0.5) == (F.col("yrfi") == 1)
    return standing().join(picks, MATCHUP, "left").select(*SETTLED, "yrfi_prob", F.when(F.col("picked"), F.coalesce(hit, F.lit(False))).alias("correct"))


LIVE_COLUMNS = ["fetched_at", "page_id", "away_team", "home_team", "away_score", "home_score", "away_1st", "home_1st"]


def live_scoreboard_stream(
    spark: SparkSession, tables_dir: str, day: dt.date = SEASON.as_of, files_per_batch: int = 1000
) -> DataFrame:
    """Follow one live day: the state of each game from its newest box score page.

    A stateful streaming aggregation keeps the newest page per game (by fetch time, then page
    id) in the checkpointed state store; in update mode each micro-batch emits only games that
    changed, which replace their rows in the live table.
    """
    root = stream_root(spark, tables_dir, f"live-{day}")
    table = os.path.join(root, "games")
    pages = read_stream(spark, tables_dir, "boxscore_pages", files_per_batch).filter(F.col("requested_date") == F.lit(day))
    parsed = accepted(parse_pages(pages))
    latest = parsed.groupBy("game_id").agg(F.max(F.struct(*LIVE_COLUMNS)).alias("p")).select("game_id", "p.*")

    def merge(changed: DataFrame, batch_id: int) -> None:
        prev = read_state(spark, table)
        rows = changed.select("game_id", *LIVE_COLUMNS)
        merged = rows if prev is None else prev.join(rows.select("game_id"), "game_id", "left_anti").unionByName(rows)
        store.write_table(merged, table)

    run_available(
        latest.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint(spark, tables_dir, f"live-{day}"))
    )
    current = read_state(spark, table)
    if current is None:
        current = spark.createDataFrame([], parsed.select("game_id", *LIVE_COLUMNS).schema)
    return current.select(
        "game_id",
        "fetched_at",
        "away_team",
        "home_team",
        "away_score",
        "home_score",
        "away_1st",
        "home_1st",
        (F.col("away_1st") + F.col("home_1st") > 0).alias("run_in_first"),
    )

"""The season's game table rebuilt by replaying every daily refresh on what had landed by then."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inningflow.config import SEASON
from inningflow.operators.odds_lines import date_spine
from inningflow.sources import fs, store
from inningflow.sources.boxscore_pages import extract_boxscores
from inningflow.sources.scoreboards import listings
from inningflow.sources.tables import read_table, spread

VALUES = ["game_date", "away_team", "home_team", "away_record", "home_record", "away_score", "home_score", "away_1st", "home_1st"]
LEDGER = "run_date date, n_new bigint, n_changed bigint, n_same bigint, n_games bigint, n_played bigint"


def batches(listed: DataFrame, pages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(run_date, game_id, game): what each daily run from start to end reads.

    Run D takes the games listed for the day before, the day itself or the next, by responses that
    had landed by the end of D, each with its newest page of that time. `pages` has one row per game
    and landing day, so a game polled all day counts once.
    """
    first, last = F.greatest(F.date_add("requested_date", -1), "landed", F.lit(start)), F.least(F.date_add("requested_date", 1), F.lit(end))
    runs = listed.filter(first <= last).select("game_id", "requested_date", F.explode(F.sequence(first, last)).alias("run_date"))
    runs = runs.groupBy("game_id", "run_date").agg(F.max("requested_date").alias("game_date"))
    newest = runs.join(pages, "game_id").filter(F.col("landed") <= F.col("run_date")).groupBy("game_id", "run_date", "game_date").agg(F.max("page").alias("page"))
    return newest.select("run_date", "game_id", F.struct("game_date", *[f"page.{c}" for c in VALUES[1:]]).alias("game"))


def replay(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Each batch row with `old`, the game as it was before that run: from its last run in the batch,
    else from the stored table, else null."""
    earlier = F.lag("game").over(Window.partitionBy("game_id").orderBy("run_date"))
    before = stored.select("game_id", F.col("game").alias("kept"))
    return batch.withColumn("earlier", earlier).join(before, "game_id", "left").select("run_date", "game_id", "game", F.coalesce("earlier", "kept").alias("old"))


def ledger(replayed: DataFrame, start: dt.date, end: dt.date, n_games: int, n_played: int) -> DataFrame:
    """What each run added and changed, and the table's size after it; one row per day."""
    played = lambda g: (F.col(f"{g}.away_score").isNotNull() & F.col(f"{g}.home_score").isNotNull()).cast("long")
    new, same = F.col("old").isNull(), F.col("old").eqNullSafe(F.col("game"))
    days = replayed.groupBy("run_date").agg(
        F.count_if(new).alias("n_new"), F.count_if(~new & ~same).alias("n_changed"), F.count_if(same).alias("n_same"), F.sum(played("game") - played("old")).alias("more")
    )
    spine = date_spine(replayed.sparkSession, start, end).toDF("run_date")
    rows = spine.join(days, "run_date", "left").fillna(0)
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return rows.select(
        "run_date", "n_new", "n_changed", "n_same", (F.sum("n_new").over(so_far) + n_games).alias("n_games"), (F.sum("more").over(so_far) + n_played).alias("n_played")
    )


class MonthlyGames:
    """The replayed game table, kept by month, with the ledger of the runs it holds.

    A commit is one small file that names the folder of every month, of the ledger's parts and the
    last run applied. Months that a commit doesn't touch keep their folders, and a stop before the
    commit leaves the table at the run before.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        known = fs.latest_marker(spark, os.path.join(path, "_commits"))
        self.state = json.loads(known) if known else {"through": None, "months": {}, "ledger": []}

    def read(self, months: list[str] | None = None) -> DataFrame:
        folders = [f for m, f in self.state["months"].items() if months is None or m in months]
        page = "away_team: string, home_team: string, away_record: string, home_record: string, away_score: int, home_score: int, away_1st: int, home_1st: int"
        schema = f"game_id bigint, game struct<game_date: date, {page}>"
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(*self.state["ledger"])

    def apply(self, batch: DataFrame, start: dt.date, end: dt.date) -> None:
        """Add the runs from start to end: rewrite the months with added or changed games."""
        version = os.path.join(self.path, fs.unique_name())
        played = F.count_if(F.col("game.away_score").isNotNull() & F.col("game.home_score").isNotNull())
        n_games, n_played = self.read().agg(F.count("*"), played).first()
        replay(batch, self.read()).write.parquet(f"{version}/replayed")
        replayed = self.spark.read.parquet(f"{version}/replayed")
        ledger(replayed, start, end, n_games, n_played).coalesce(1).write.parquet(f"{version}/ledger")
        latest = replayed.groupBy("game_id").agg(F.max_by("game", "run_date").alias("game"), F.min_by(F.struct("old"), "run_date")["old"].alias("old"))
        moved = latest.filter(~F.col("old").eqNullSafe(F.col("game")))
        month = lambda g: F.date_format(f"{g}.game_date", "yyyy-MM")
        touched = sorted(r[0] for r in moved.select(F.explode(F.array_compact(F.array(month("game"), month("old"))))).distinct().collect())
        kept = self.read(touched).join(latest, "game_id", "left_anti")
        rows = kept.unionByName(latest.select("game_id", "game")).withColumn("month", month("game")).filter(F.col("month").isin(touched))
        rows.repartition("month").write.partitionBy("month").parquet(f"{version}/games")
        written = {n.split("=")[1]: f"{version}/games/{n}" for n in fs.list_names(self.spark, f"{version}/games") if n.startswith("month=")}
        months = {m: f for m, f in self.state["months"].items() if m not in touched} | written
        self.state = {"through": end.isoformat(), "months": months, "ledger": [*self.state["ledger"], f"{version}/ledger"]}
        fs.create_marker(self.spark, os.path.join(self.path, "_commits", fs.unique_name()), json.dumps(self.state))


def newest_per_day(extracted: DataFrame) -> DataFrame:
    """The newest page per game and UTC landing day; `page` orders by fetch time, then page id."""
    page = F.struct("fetched_at", "page_id", *VALUES[1:])
    return extracted.groupBy("game_id", F.to_date("fetched_at").alias("landed")).agg(F.max(page).alias("page"))


def replay_daily_refreshes(
    spark: SparkSession, tables_dir: str, start: dt.date = SEASON.start, end: dt.date = SEASON.as_of, days_per_commit: int = 40
) -> DataFrame:
    """Replay the daily refreshes from start to end and return their ledger; writes the game table by
    month. Goes on after the last run that an earlier call committed."""
    games = MonthlyGames(spark, store.location(spark, tables_dir, "tables", f"replayed_games-{start}"))
    through = games.state["through"]
    day = dt.date.fromisoformat(through) + dt.timedelta(days=1) if through else start
    if day <= end:
        staging = store.location(spark, tables_dir, "staging", "replay")
        pages = store.write_and_reload(newest_per_day(extract_boxscores(spread(read_table(spark, tables_dir, "boxscore_pages")))), f"{staging}-pages")
        listed = store.write_and_reload(listings(spread(read_table(spark, tables_dir, "scoreboard_payloads"))), f"{staging}-listings")
    while day <= end:
        last = min(day + dt.timedelta(days=days_per_commit - 1), end)
        games.apply(batches(listed, pages, day, last), day, last)
        day = last + dt.timedelta(days=1)
    return games.ledger().filter(F.col("run_date") <= F.lit(end))

"""Game-table jobs: each takes the session and a folder of landed tables and returns a DataFrame.

Jobs that produce a table the pipeline keeps write it to the dataset's job folder (see
`inningflow.sources.store`) and return a scan of what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.config import SEASON
from inningflow.functions.numbers import yrfi_flag
from inningflow.functions.text import normalise_team
from inningflow.operators import form, games
from inningflow.sources import store
from inningflow.sources.boxscore_pages import accepted, latest_pages, parse_pages, rejected
from inningflow.sources.scoreboards import scoreboard_game_ids as _game_ids
from inningflow.sources.tables import read_table, spread


def _typed(spark: SparkSession, tables_dir: str, keep_stored_label: bool = False) -> DataFrame:
    return games.type_games(read_table(spark, tables_dir, "boxscores"), keep_stored_label)


def typed_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored game table with numbers read from landed text, the label and a played flag."""
    return _typed(spark, tables_dir).select(*games.TYPED_COLUMNS)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored label value a model trains on, nulls left out, largest first."""
    return games.class_balance(read_table(spark, tables_dir, "boxscores").select("yrfi"))


def yrfi_rate_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of played games with a first-inning run."""
    return games.yrfi_rate_by_date(_typed(spark, tables_dir))


def duplicate_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchup keys stored more than once: doubleheaders versus repeated landings."""
    return games.duplicate_matchups(read_table(spark, tables_dir, "boxscores"))


def label_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games whose label disagrees with their stored first-inning runs."""
    return games.label_consistency(_typed(spark, tables_dir, keep_stored_label=True))


def unplayed_labelled_games(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Past games without a score that still carry the label 0."""
    return games.unplayed_labelled_games(_typed(spark, tables_dir), as_of)


def slate_or_latest(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """The slate to score: the day's games, else those of the latest stored date."""
    rows = _typed(spark, tables_dir).select("ingest_seq", "game_id", "game_date", "away_team", "home_team")
    return games.slate_or_latest(rows, as_of)


def team_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table first-inning profile of each team per role."""
    return form.team_profiles(_typed(spark, tables_dir))


def role_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline model features on every labelled game; records the class balance beside them."""
    typed = _typed(spark, tables_dir, keep_stored_label=True)
    store.write_table(
        games.class_balance(typed.select(F.col("stored_yrfi").alias("yrfi"))),
        store.location(spark, tables_dir, "reports", "class_balance"),
    )
    return form.role_means(typed)


def team_form_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Each team's current form per role from its last ten games before `as_of`."""
    return form.team_form_as_of(_typed(spark, tables_dir), as_of)


def training_rows(typed: DataFrame, include_current: bool = True) -> DataFrame:
    return form.training_set(typed, include_current=include_current)


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pregame training set (rolling ten-game form, current game included); writes the training table."""
    rows = training_rows(_typed(spark, tables_dir))
    return store.write_and_reload(rows, store.location(spark, tables_dir, "tables", "training"))


def training_set_without_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time training set: form from the ten games before, never the game itself."""
    return training_rows(_typed(spark, tables_dir), include_current=False)


def scoreboard_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games each landed scoreboard announces, one row per game and requested date."""
    return _game_ids(spread(read_table(spark, tables_dir, "scoreboard_payloads")))


def extract_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed box score page with two team names, parsed."""
    return accepted(parse_pages(spread(read_table(spark, tables_dir, "boxscore_pages"))))


def boxscore_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with fewer than two team names; written to the quarantine table."""
    bad = rejected(parse_pages(spread(read_table(spark, tables_dir, "boxscore_pages"))))
    return store.write_and_reload(bad, store.location(spark, tables_dir, "quarantine", "boxscore_pages"))


def late_scoring_corrections(
    spark: SparkSession, tables_dir: str, before: dt.date = SEASON.as_of
) -> DataFrame:
    """Games whose first-inning line changed between final fetches (dates before `before`)."""
    pages = read_table(spark, tables_dir, "boxscore_pages").filter(F.col("requested_date") < F.lit(before))
    finals = accepted(parse_pages(spread(pages))).filter(F.col("away_score").isNotNull() & F.col("home_score").isNotNull())
    latest = F.max_by(F.struct("away_1st", "home_1st"), F.struct("fetched_at", "page_id"))
    out = (
        finals.groupBy("game_id")
        .agg(
            F.count_distinct("away_1st", "home_1st").alias("n_versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            latest.alias("latest"),
        )
        .filter(F.col("n_versions") > 1)
    )
    return out.select(
        "game_id",
        "n_versions",
        "first_fetched_at",
        "last_fetched_at",
        F.col("latest.away_1st").alias("latest_away_1st"),
        F.col("latest.home_1st").alias("latest_home_1st"),
        yrfi_flag("latest.away_1st", "latest.home_1st").alias("latest_yrfi"),
    )


GAME_COLUMNS = [
    "game_id",
    "game_date",
    "away_team",
    "home_team",
    "away_record",
    "home_record",
    "away_score",
    "home_score",
    "away_1st",
    "home_1st",
    "yrfi",
    "is_played",
    "ingest_seq",
]


def refresh_batch(
    game_ids: DataFrame, extracted: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Batch rows for the games scoreboards list from `start` to `end`: each game at its latest
    listed date, read from its newest parsed page; games without a page are skipped."""
    listed = (
        game_ids.filter(F.col("requested_date").between(F.lit(start), F.lit(end)))
        .groupBy("game_id")
        .agg(F.max("requested_date").alias("game_date"))
    )
    page = latest_pages(extracted.join(listed.select("game_id"), "game_id", "left_semi"))
    return listed.join(page, "game_id").select(
        "game_id",
        "game_date",
        "away_team",
        "home_team",
        "away_record",
        "home_record",
        "away_score",
        "home_score",
        "away_1st",
        "home_1st",
    )


def refreshed_games(
    spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date, quarantine: bool = True, existing: DataFrame | None = None
) -> DataFrame:
    """The game table after upserting the start..end refresh (not written).

    `existing` is the typed game table to update; by default the landed one.

    Only pages of games the scoreboards list for the window are parsed (a semi-join on the
    listed game ids), so a daily refresh costs the window's pages, not the whole landing
    history. Their rejected pages go to the quarantine table.
    """
    game_ids = _game_ids(spread(read_table(spark, tables_dir, "scoreboard_payloads")))
    listed = game_ids.filter(F.col("requested_date").between(F.lit(start), F.lit(end))).select("game_id").distinct()
    pages = read_table(spark, tables_dir, "boxscore_pages").join(listed, "game_id", "left_semi")
    parsed = store.write_and_reload(
        parse_pages(spread(pages)), store.location(spark, tables_dir, "staging", f"pages-{start}-{end}")
    )
    if quarantine:
        store.write_table(rejected(parsed), store.location(spark, tables_dir, "quarantine", "boxscore_pages"))
    batch = refresh_batch(game_ids, accepted(parsed), start, end)
    existing = _typed(spark, tables_dir) if existing is None else existing
    return games.upsert_games(existing, batch).select(*GAME_COLUMNS)


def ingest_boxscores(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SEASON.refresh_start,
    end: dt.date = SEASON.refresh_end,
) -> DataFrame:
    """Daily refresh of the game table (yesterday to tomorrow), upserted by matchup key.

    Rejected pages go to the quarantine table; the new game table replaces the old one only
    once it is completely written.
    """
    out = refreshed_games(spark, tables_dir, start, end)
    return store.write_and_reload(out, store.location(spark, tables_dir, "tables", "games"))


def ingest_boxscores_range(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SEASON.start,
    end: dt.date = SEASON.end,
    go_on: bool = False,
) -> DataFrame:
    """Rebuild the game table of a range from landed scoreboards and pages alone.

    The table starts empty, or with `go_on` from what the last call wrote, so that consecutive
    ranges build on each other. It replaces the old one only once it is completely written.
    """
    path = store.location(spark, tables_dir, "tables", "backfilled_games")
    typed = _typed(spark, tables_dir)
    before = typed.limit(0)
    if go_on and store.current_version(spark, path) is not None:
        before = store.read_current(spark, path).drop("is_played")
        before = before.select(*before.columns, *[F.lit(None).cast(typed.schema[c].dataType).alias(c) for c in typed.columns if c not in before.columns])
    return store.write_and_reload(refreshed_games(spark, tables_dir, start, end, existing=before), path)


def point_in_time_features(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """One feature table for training and scoring alike: each game's team profiles as they stood
    before its day, the next slate included; writes it."""
    rows = form.profiles_before(ingest_boxscores_range(spark, tables_dir), as_of)
    return store.write_and_reload(rows, store.location(spark, tables_dir, "tables", "point_in_time_features"))


def reconcile_game_table(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Which past games of the stored table are missing, outdated or changed against landed pages."""
    return games.reconcile(games.latest_per_game(_typed(spark, tables_dir)), ingest_boxscores_range(spark, tables_dir), as_of)


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw team name in the stored tables with its normalised form and how often it occurs."""
    parts = []
    for source in ["boxscores", "odds_lines", "yrfi_picks"]:
        t = read_table(spark, tables_dir, source).select("away_team", "home_team")
        parts.append(
            t.select(F.lit(source).alias("source"), F.explode(F.array("away_team", "home_team")).alias("raw"))
        )
    names = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("raw").isNotNull())
    return names.groupBy("source", "raw").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "source", "raw", normalise_team("raw").alias("normalised"), "n_rows"
    )

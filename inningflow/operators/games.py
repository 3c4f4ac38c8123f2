"""The game table: typing, audits, slate choice and keyed upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningflow.functions.numbers import text_int, text_int_or_zero, yrfi_flag
from inningflow.functions.text import normalise_team, strip_ws
from inningflow.operators.sequence import append_sequence

MATCHUP = ["game_date", "away_team", "home_team"]

TYPED_COLUMNS = [
    "ingest_seq",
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
]


def type_games(boxscores: DataFrame, keep_stored_label: bool = False) -> DataFrame:
    """Typed game table: trimmed names, numbers read from landed text, label and played flag.

    Scores that do not read are null; first-inning runs that do not read are 0; a null
    stored label reads as 0. `keep_stored_label` adds `stored_yrfi`, the label as landed.
    """
    away_score, home_score = text_int("away_score"), text_int("home_score")
    cols = [
        "ingest_seq",
        "game_id",
        "game_date",
        strip_ws("away_team").alias("away_team"),
        strip_ws("home_team").alias("home_team"),
        "away_record",
        "home_record",
        away_score.alias("away_score"),
        home_score.alias("home_score"),
        text_int_or_zero("away_1st").alias("away_1st"),
        text_int_or_zero("home_1st").alias("home_1st"),
        F.coalesce(F.col("yrfi"), F.lit(0)).alias("yrfi"),
        (away_score.isNotNull() & home_score.isNotNull()).alias("is_played"),
    ]
    if keep_stored_label:
        cols.append(F.col("yrfi").alias("stored_yrfi"))
    return boxscores.select(*cols)


def class_balance(boxscores: DataFrame, label: str = "yrfi") -> DataFrame:
    """Rows per non-null stored label value, largest first."""
    return (
        boxscores.filter(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(label))
    )


def yrfi_rate_by_date(typed: DataFrame) -> DataFrame:
    """Share of played games per date with a first-inning run (repeats counted)."""
    return (
        typed.filter("is_played")
        .groupBy("game_date")
        .agg(
            F.count(F.lit(1)).alias("n_played"),
            F.count_if(F.col("away_1st") + F.col("home_1st") > 0).alias("n_yrfi"),
        )
        .withColumn("yrfi_rate", F.col("n_yrfi") / F.col("n_played"))
    )


def duplicate_matchups(boxscores: DataFrame) -> DataFrame:
    """Matchup keys held by more than one row: doubleheaders (several game ids) or repeated landings."""
    keyed = boxscores.select(
        "game_date", strip_ws("away_team").alias("away_team"), strip_ws("home_team").alias("home_team"), "game_id"
    )
    return (
        keyed.groupBy(*MATCHUP)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("game_id").alias("n_games"))
        .filter(F.col("n_rows") > 1)
        .withColumn("is_doubleheader", F.col("n_games") > 1)
    )


def label_consistency(typed_with_label: DataFrame) -> DataFrame:
    """Rows whose stored label disagrees with the label their stored first-inning runs give."""
    recomputed = yrfi_flag("away_1st", "home_1st")
    return typed_with_label.filter(
        F.col("stored_yrfi").isNotNull() & (F.col("stored_yrfi") != recomputed)
    ).select(
        "ingest_seq",
        "game_id",
        "game_date",
        "away_1st",
        "home_1st",
        F.col("stored_yrfi"),
        recomputed.alias("recomputed_yrfi"),
    )


def unplayed_labelled_games(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Games dated before `as_of` without both scores, which still carry a label."""
    return typed.filter((F.col("game_date") < F.lit(as_of)) & ~F.col("is_played")).select(
        "ingest_seq", "game_id", "game_date", "away_team", "home_team", "yrfi"
    )


COMPARED = ["away_score", "home_score", "away_1st", "home_1st"]


def latest_per_game(typed: DataFrame) -> DataFrame:
    """The row with the largest ingest_seq per game_id."""
    return latest_per_matchup(typed, ["game_id"])


def reconcile(stored: DataFrame, landed: DataFrame, as_of: dt.date) -> DataFrame:
    """Games before `as_of` whose stored row disagrees with what landed, and how.

    Both sides have one row per game_id. `status` is the first that holds: missing (only landed),
    unlanded (only stored), late_result (only the landed row is played), no_final_page (only the
    stored one is), changed (a score or first-inning runs differ). Other games have no row.
    """
    side = lambda df, who: df.select("game_id", F.struct("game_date", "away_team", "home_team", "is_played", *COMPARED).alias(who))
    both = side(stored, "stored").join(side(landed, "landed"), "game_id", "full")
    differ = [~F.col(f"stored.{c}").eqNullSafe(F.col(f"landed.{c}")) for c in COMPARED]
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("landed").isNull(), "unlanded")
        .when(F.col("landed.is_played") & ~F.col("stored.is_played"), "late_result")
        .when(F.col("stored.is_played") & ~F.col("landed.is_played"), "no_final_page")
        .when(differ[0] | differ[1] | differ[2] | differ[3], "changed")
    )
    shown = F.coalesce("landed", "stored")
    out = both.select(
        "game_id", *[shown[c].alias(c) for c in ("game_date", "away_team", "home_team")], status.alias("status"),
        *[F.col(f"{who}.{c}").alias(f"{who}_{c}") for who in ("stored", "landed") for c in COMPARED],
    )
    return out.filter(F.col("status").isNotNull() & (F.col("game_date") < F.lit(as_of)))


def slate_or_latest(games: DataFrame, as_of: dt.date) -> DataFrame:
    """That day's rows; if it has none, the rows of the table's latest date (even a later one).

    The chosen date is a one-row aggregate, broadcast into a semi-join.
    """
    pick = games.agg(
        F.coalesce(F.max(F.when(F.col("game_date") == F.lit(as_of), F.col("game_date"))), F.max("game_date")).alias(
            "game_date"
        )
    )
    return games.join(F.broadcast(pick), "game_date", "left_semi")


def latest_per_matchup(typed: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """The row with the largest ingest_seq per key (default: exact trimmed matchup)."""
    keys = key_cols or MATCHUP
    others = [c for c in typed.columns if c not in keys]
    return typed.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col("ingest_seq")).alias("r")
    ).select(*keys, "r.*")


def normalised_scores(typed: DataFrame) -> DataFrame:
    """Latest typed row per normalised matchup key, for joining odds lines to results."""
    norm = typed.withColumn("away_team", normalise_team("away_team")).withColumn(
        "home_team", normalise_team("home_team")
    )
    return latest_per_matchup(norm)


def upsert_games(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace stored games by matchup key with a batch, then relabel every row.

    Existing rows whose (game_date, away_team, home_team) equals a batch row's are dropped;
    every batch row is added, doubleheaders included. Batch rows get ingest_seq values above
    every stored one, numbered in (game_date, game_id) order, so re-running with the same
    inputs gives the same table. yrfi is recomputed from first-inning runs on all rows.
    """
    keys = batch.select(*MATCHUP).distinct()
    kept = existing.join(keys, MATCHUP, "left_anti")
    base = existing.agg(F.coalesce(F.max("ingest_seq"), F.lit(0)).alias("base"))
    numbered = append_sequence(batch, base, ["game_date", "game_id"])
    out = kept.select(*numbered.columns).unionByName(numbered)
    return out.withColumn("yrfi", yrfi_flag("away_1st", "home_1st")).withColumn(
        "is_played", F.col("away_score").isNotNull() & F.col("home_score").isNotNull()
    )

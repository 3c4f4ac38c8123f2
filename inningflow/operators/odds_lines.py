"""The stored odds table: de-duplication, date gaps, scores attached through normalised keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningflow.functions.numbers import nan_to_null
from inningflow.functions.text import normalise_team
from inningflow.operators.games import normalised_scores
from inningflow.sources.schemas import ODDS_LINE_VALUES

ODDS_KEY = ["game_date", "home_team", "away_team"]
ODDS_COLUMNS = ["ingest_seq", *ODDS_KEY, "bookmaker_used", *ODDS_LINE_VALUES]


def last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole last row per key by `order` (nulls and NaN kept): one aggregation shuffle."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r")).select(*keys, "_r.*")


def dedup_odds_lines(odds: DataFrame) -> DataFrame:
    """Last landed line per exact matchup key (names as stored)."""
    return last_per_key(odds, ODDS_KEY, ["ingest_seq"]).select(*ODDS_COLUMNS)


def date_spine(spark, start: dt.date, end: dt.date) -> DataFrame:
    """Every date from start to end inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("game_date"))


def missing_odds_dates(
    odds: DataFrame, start: dt.date, end: dt.date, update_existing: bool = False
) -> DataFrame:
    """Dates in range without any stored odds line (all of them with `update_existing`)."""
    spine = date_spine(odds.sparkSession, start, end)
    if update_existing:
        return spine
    stored = odds.select("game_date").filter(F.col("game_date").between(F.lit(start), F.lit(end))).distinct()
    return spine.join(stored, "game_date", "left_anti")


def attach_scores(odds: DataFrame, typed_games: DataFrame) -> DataFrame:
    """Every odds line once, names normalised, with records and scores of the latest game row
    under the same normalised key. `has_game` tells a key match from a match with null scores.
    Other columns of `odds` stay.

    Both sides are sorted for the join. Spark would otherwise judge the game table by the size of
    its compressed files and collect all its scores on the driver to broadcast them."""
    lines = odds.withColumn("home_team", normalise_team("home_team")).withColumn(
        "away_team", normalise_team("away_team")
    )
    scores = normalised_scores(typed_games).select(
        "game_date",
        "away_team",
        "home_team",
        "away_record",
        "away_score",
        "home_record",
        "home_score",
        F.lit(True).alias("has_game"),
    )
    return lines.join(scores.hint("merge"), ["game_date", "away_team", "home_team"], "left").select(
        *odds.columns,
        "away_record",
        "away_score",
        "home_record",
        "home_score",
        F.coalesce("has_game", F.lit(False)).alias("has_game"),
    )


def odds_with_scores(odds: DataFrame, typed_games: DataFrame) -> DataFrame:
    return attach_scores(odds, typed_games).drop("has_game")


def unmatched_odds_matchups(odds: DataFrame, typed_games: DataFrame, as_of: dt.date) -> DataFrame:
    """Past odds lines that find no game under normalised keys (often a naming mismatch)."""
    return (
        attach_scores(odds.filter(F.col("game_date") < F.lit(as_of)), typed_games)
        .filter(~F.col("has_game"))
        .select("ingest_seq", "game_date", "home_team", "away_team")
    )


def patch_scores(lines: DataFrame, typed_games: DataFrame) -> DataFrame:
    """Fill null scores from the latest game row under the normalised key, each side on its own;
    existing values, 0 included, are never replaced. Joined as in `attach_scores`."""
    patch = normalised_scores(typed_games).select(
        "game_date",
        "away_team",
        "home_team",
        F.col("away_score").alias("_patch_away"),
        F.col("home_score").alias("_patch_home"),
    )
    return (
        lines.join(patch.hint("merge"), ["game_date", "away_team", "home_team"], "left")
        .withColumn("away_score", F.coalesce("away_score", "_patch_away"))
        .withColumn("home_score", F.coalesce("home_score", "_patch_home"))
        .drop("_patch_away", "_patch_home")
    )


def ats_features() -> dict[str, Column]:
    """Features of the against-the-spread model, null where an odds value is missing or unusable:
    the home spread, ln(ml_home/ml_away), ln(over_odds/under_odds) and the total."""

    def log_ratio(a: str, b: str) -> Column:
        ratio = F.try_divide(nan_to_null(a), F.when(F.col(b) > 0, nan_to_null(b)))
        return F.when(ratio > 0, F.ln(ratio))

    return {
        "spread_diff": nan_to_null("spread_home"),
        "ml_diff": log_ratio("ml_home", "ml_away"),
        "log_odds_diff": log_ratio("over_odds", "under_odds"),
        "total": nan_to_null("total"),
    }


def ats_rows(scored_lines: DataFrame) -> DataFrame:
    """Lines with final scores and all of `ats_features`: the features, the scores and who won
    against the spread.

    The home side wins when home_score + spread_home > away_score, otherwise (pushes included)
    the away side does.
    """
    winner = F.when(F.col("home_score") + F.col("spread_home") > F.col("away_score"), F.lit("Home")).otherwise(F.lit("Away"))
    features = ats_features()
    rows = scored_lines.select("ingest_seq", "away_score", "home_score", *[c.alias(n) for n, c in features.items()], winner.alias("ats_winner"))
    return rows.dropna()


def ats_training_set(scored_lines: DataFrame) -> DataFrame:
    """Against-the-spread training rows: `ats_rows` without the scores."""
    return ats_rows(scored_lines).select("ingest_seq", *ats_features(), "ats_winner")


def ats_cover_by_team(scored_lines: DataFrame) -> DataFrame:
    """Each team's record against the spread over lines with final scores and a home spread."""
    spread = nan_to_null("spread_home")
    rows = scored_lines.filter(F.col("away_score").isNotNull() & F.col("home_score").isNotNull() & spread.isNotNull())
    home_covers = F.col("home_score") + spread > F.col("away_score")
    sides = rows.select(
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), home_covers.alias("covers")),
                F.struct(F.col("away_team").alias("team"), (~home_covers).alias("covers")),
            )
        )
    )
    return (
        sides.groupBy("team")
        .agg(F.count(F.lit(1)).alias("n_games"), F.count_if("covers").alias("n_covers"))
        .withColumn("cover_rate", F.col("n_covers") / F.col("n_games"))
    )

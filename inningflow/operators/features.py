"""Scoring features for pregame first-inning predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningflow.operators.form import team_profiles

MATCHUP = ["game_date", "away_team", "home_team"]
FEATURE_COLUMNS = [*MATCHUP, "away_yrfi_rate", "away_avg_1st", "home_yrfi_rate", "home_avg_1st", "total"]


def matchup_features(typed: DataFrame, market: DataFrame, as_of: dt.date) -> DataFrame:
    """Every known matchup plus the day's market games, with both sides' whole-table profiles
    and, for the day's market games, the market total. Nothing is dropped yet.

    `market` holds one total per exact matchup key of day `as_of`. Profiles have one row per
    team and role, so their joins are broadcast at run time.
    """
    profiles = team_profiles(typed)
    away = profiles.filter(F.col("role") == "away").select(
        F.col("team").alias("away_team"),
        F.col("yrfi_rate").alias("away_yrfi_rate"),
        F.col("avg_1st").alias("away_avg_1st"),
    )
    home = profiles.filter(F.col("role") == "home").select(
        F.col("team").alias("home_team"),
        F.col("yrfi_rate").alias("home_yrfi_rate"),
        F.col("avg_1st").alias("home_avg_1st"),
    )
    day_market = market.filter(F.col("game_date") == F.lit(as_of)).select(*MATCHUP, "total")
    matchups = typed.select(*MATCHUP).unionByName(day_market.select(*MATCHUP)).distinct()
    return (
        matchups.join(away, "away_team", "left")
        .join(home, "home_team", "left")
        .join(day_market, MATCHUP, "left")
        .select(*FEATURE_COLUMNS)
    )


def complete_features(features: DataFrame) -> DataFrame:
    """Rows whose two side profiles exist (unknown teams drop out)."""
    return features.filter(F.col("away_yrfi_rate").isNotNull() & F.col("home_yrfi_rate").isNotNull())


def missing_totals(features: DataFrame, market: DataFrame, as_of: dt.date) -> DataFrame:
    """The day's matchups left without a market total, checked before incomplete rows drop.
    Empty when the market has no row for the day at all."""
    has_market = market.filter(F.col("game_date") == F.lit(as_of)).select(F.lit(1).alias("_m")).limit(1)
    return (
        features.filter((F.col("game_date") == F.lit(as_of)) & F.col("total").isNull())
        .crossJoin(F.broadcast(has_market))
        .select(*MATCHUP)
    )

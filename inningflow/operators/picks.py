"""Grading stored first-inning predictions and the accuracy dashboard's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningflow.functions.odds import complement, payout_multiple, probability_tier
from inningflow.functions.text import strip_ws

MATCHUP = ["game_date", "away_team", "home_team"]
TIERS = [1, 2, 3, 4, 5]


def latest_labels(boxscores: DataFrame) -> DataFrame:
    """Stored label (possibly null) of the latest row per trimmed, case-kept matchup key."""
    keyed = boxscores.select(
        "game_date",
        strip_ws("away_team").alias("away_team"),
        strip_ws("home_team").alias("home_team"),
        "ingest_seq",
        "yrfi",
    )
    return keyed.groupBy(*MATCHUP).agg(F.max_by("yrfi", "ingest_seq").alias("label"))


def graded_picks(picks: DataFrame, boxscores: DataFrame, as_of: dt.date) -> DataFrame:
    """Every prediction row with its outcome and grade.

    `correct` is null when the outcome is unknown or the game is not before `as_of`; a
    probability of at least 0.5 predicts a run. A null probability is graded wrong.
    """
    p = F.col("yrfi_prob")
    hit = ((p >= 0.5) & (F.col("label") == 1)) | ((p < 0.5) & (F.col("label") == 0))
    gradable = F.col("label").isNotNull() & (F.col("game_date") < F.lit(as_of))
    return (
        picks.join(latest_labels(boxscores), MATCHUP, "left")
        .select(
            *MATCHUP,
            "total",
            "yrfi_prob",
            probability_tier("yrfi_prob").alias("tier"),
            "label",
            F.when(gradable, F.coalesce(hit, F.lit(False))).alias("correct"),
        )
    )


def accuracy_slate(graded: DataFrame, day: dt.date, as_of: dt.date) -> DataFrame:
    """One day's predictions with both tiers, the total and, for a past day, the grade."""
    rows = graded.filter(F.col("game_date") == F.lit(day))
    correct = F.col("correct") if day < as_of else F.lit(None).cast("boolean")
    return rows.select(
        *MATCHUP,
        "yrfi_prob",
        "tier",
        complement("yrfi_prob").alias("nrfi_prob"),
        probability_tier(complement("yrfi_prob")).alias("nrfi_tier"),
        "total",
        correct.alias("correct"),
    )


def accuracy_daily(graded: DataFrame) -> DataFrame:
    """Correct, incorrect and all predictions per date (the total counts ungraded rows)."""
    return graded.groupBy("game_date").agg(
        F.count_if(F.col("correct")).alias("n_correct"),
        F.count_if(~F.col("correct")).alias("n_incorrect"),
        F.count(F.lit(1)).alias("n_total"),
    )


def accuracy_cumulative(daily: DataFrame) -> DataFrame:
    """Running totals of the daily counts through each date (one row per date, so the
    unpartitioned running window orders only the date table)."""
    w = Window.orderBy("game_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "game_date",
        F.sum("n_correct").over(w).alias("cum_correct"),
        F.sum("n_incorrect").over(w).alias("cum_incorrect"),
        F.sum("n_total").over(w).alias("cum_total"),
    )


def settle_bets(bets: DataFrame, typed: DataFrame) -> DataFrame:
    """Daily and running profit of one unit on a first-inning run per row of `bets`.

    `typed` is the typed game table; its latest row per matchup settles a bet. Without one, or
    with a game that wasn't played, the bet is void: it is counted apart and returns nothing.
    """
    result = F.when(F.col("is_played"), F.col("away_1st") + F.col("home_1st") > 0)
    outcome = F.max_by(F.struct(result.alias("won")), "ingest_seq")["won"]
    settled = bets.join(typed.groupBy(*MATCHUP).agg(outcome.alias("won")), MATCHUP, "left")
    returned = F.when(F.col("won"), payout_multiple("yrfi_odds")).when(~F.col("won"), -1.0).otherwise(0.0)
    daily = settled.groupBy("game_date").agg(
        F.count("won").alias("n_bets"),
        F.count_if("won").alias("n_won"),
        F.count_if(F.col("won").isNull()).alias("n_void"),
        F.sum(returned).alias("profit"),
    )
    w = Window.orderBy("game_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    return daily.withColumns({"balance": F.round(F.sum("profit").over(w), 8), "profit": F.round("profit", 8)})


def _tier_spine(spark) -> DataFrame:
    return spark.range(1, 6).select(F.col("id").cast("int").alias("tier"))


def tier_accuracy(graded: DataFrame, day: dt.date) -> DataFrame:
    """Five rows, one per tier: graded hits and misses through `day` and the hit percentage."""
    counts = (
        graded.filter(F.col("game_date") <= F.lit(day))
        .groupBy("tier")
        .agg(F.count_if(F.col("correct")).alias("correct"), F.count_if(~F.col("correct")).alias("incorrect"))
    )
    out = _tier_spine(graded.sparkSession).join(counts, "tier", "left").select(
        "tier",
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.coalesce("incorrect", F.lit(0)).cast("bigint").alias("incorrect"),
    )
    total = F.col("correct") + F.col("incorrect")
    return out.select(
        "tier",
        "correct",
        "incorrect",
        total.alias("total"),
        F.bround(F.col("correct") / F.greatest(total, F.lit(1)) * 100.0, 1).alias("accuracy_pct"),
    ).orderBy("tier")


def tier_summary(graded: DataFrame, day: dt.date) -> DataFrame:
    """Five rows of hits, misses and graded totals per tier, for `day` and through `day`, in one pass."""
    d = F.lit(day)
    on_day, through = F.col("game_date") == d, F.col("game_date") <= d
    counts = graded.filter(through).groupBy("tier").agg(
        F.count_if(on_day & F.col("correct")).alias("daily_correct"),
        F.count_if(on_day & ~F.col("correct")).alias("daily_incorrect"),
        F.count_if(F.col("correct")).alias("rolling_correct"),
        F.count_if(~F.col("correct")).alias("rolling_incorrect"),
    )
    cols = ["daily_correct", "daily_incorrect", "rolling_correct", "rolling_incorrect"]
    out = _tier_spine(graded.sparkSession).join(counts, "tier", "left").select(
        "tier", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    return out.select(
        "tier",
        "daily_correct",
        "daily_incorrect",
        (F.col("daily_correct") + F.col("daily_incorrect")).alias("daily_total"),
        "rolling_correct",
        "rolling_incorrect",
        (F.col("rolling_correct") + F.col("rolling_incorrect")).alias("rolling_total"),
    ).orderBy("tier")


def report_date_range(picks: DataFrame, as_of: dt.date) -> DataFrame:
    """Earliest, latest and number of prediction dates, and the report's default date:
    tomorrow if present, else today if present, else the latest."""
    tomorrow = as_of + dt.timedelta(days=1)
    d = F.col("game_date")
    return picks.agg(
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count_distinct(d).alias("n_dates"),
        F.coalesce(
            F.max(F.when(d == F.lit(tomorrow), d)), F.max(F.when(d == F.lit(as_of), d)), F.max(d)
        ).alias("default_date"),
    )


def calibration(scored: DataFrame, prob: str, label: str, buckets: int = 10) -> DataFrame:
    """Reliability table: per probability bucket, rows, mean predicted probability, observed
    rate of the label and the Brier score. A partial aggregation; one row per bucket present."""
    p, y = F.col(prob), F.col(label)
    rows = scored.filter(p.isNotNull() & ~F.isnan(p) & y.isNotNull())
    bucket = F.least(F.floor(p * buckets), F.lit(buckets - 1)).cast("int")
    return (
        rows.groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(p).alias("mean_prob"),
            F.avg(y.cast("double")).alias("actual_rate"),
            F.avg((p - y) * (p - y)).alias("brier"),
        )
        .withColumn("prob_low", F.col("bucket") / F.lit(float(buckets)))
        .select("bucket", "prob_low", "n", "mean_prob", "actual_rate", "brier")
    )

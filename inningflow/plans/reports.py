"""Prediction grading, the accuracy dashboard, value reports and quantile tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.config import SEASON
from inningflow.functions.odds import implied_probability
from inningflow.operators import games, markets, picks
from inningflow.operators.odds_lines import last_per_key
from inningflow.operators.metrics import classification_report, roc_auc
from inningflow.operators.quantiles import quantile_tiers
from inningflow.sources import store
from inningflow.sources.tables import read_table, spread

GRADED_COLUMNS = ["game_date", "away_team", "home_team", "yrfi_prob", "tier", "label", "correct"]


def _graded(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return picks.graded_picks(
        read_table(spark, tables_dir, "yrfi_picks"), read_table(spark, tables_dir, "boxscores"), as_of
    )


def graded_picks(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Every stored prediction with its actual first-inning outcome and grade."""
    return _graded(spark, tables_dir, as_of).select(*GRADED_COLUMNS)


def accuracy_slate(
    spark: SparkSession, tables_dir: str, day: dt.date = SEASON.report_day, as_of: dt.date = SEASON.as_of
) -> DataFrame:
    """One day's predictions with both tiers, the total and, for past days, the grade."""
    return picks.accuracy_slate(_graded(spark, tables_dir, as_of), day, as_of)


def accuracy_daily(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Correct, incorrect and all predictions per game date."""
    return picks.accuracy_daily(_graded(spark, tables_dir, as_of))


def accuracy_cumulative(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Running totals of correct, incorrect and all predictions through each date."""
    return picks.accuracy_cumulative(picks.accuracy_daily(_graded(spark, tables_dir, as_of)))


def tier_accuracy(
    spark: SparkSession, tables_dir: str, day: dt.date = SEASON.report_day, as_of: dt.date = SEASON.as_of
) -> DataFrame:
    """Accuracy per probability tier through the selected day, always five rows."""
    return picks.tier_accuracy(_graded(spark, tables_dir, as_of), day)


def tier_summary(
    spark: SparkSession, tables_dir: str, day: dt.date = SEASON.report_day, as_of: dt.date = SEASON.as_of
) -> DataFrame:
    """Hits, misses and graded totals per tier for the selected day and cumulatively."""
    return picks.tier_summary(_graded(spark, tables_dir, as_of), day)


def report_date_range(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Available prediction dates and the report's default date."""
    return picks.report_date_range(read_table(spark, tables_dir, "yrfi_picks"), as_of)


def _evaluable(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return _graded(spark, tables_dir, as_of).filter(F.col("correct").isNotNull() & F.col("yrfi_prob").isNotNull())


def picks_roc_auc(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """ROC AUC of stored predictions against graded outcomes."""
    return roc_auc(_evaluable(spark, tables_dir, as_of), "yrfi_prob", "label")


def picks_classification_report(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Per-class precision, recall, F1 and support of stored predictions at 0.5."""
    rows = _evaluable(spark, tables_dir, as_of).withColumn(
        "predicted", (F.col("yrfi_prob") >= 0.5).cast("int")
    )
    return classification_report(rows, "label", "predicted")


def accuracy_report(
    spark: SparkSession, tables_dir: str, day: dt.date = SEASON.report_day, as_of: dt.date = SEASON.as_of
) -> DataFrame:
    """The whole dashboard: grade once (written, so every view reads the same graded table),
    then write the slate, daily, cumulative and tier tables for `day`.

    Returns the report in long form, one row per (section, row key, measure), so the four
    tables travel as one DataFrame.
    """
    reports = store.location(spark, tables_dir, "reports", f"accuracy-{day}")
    graded = store.write_and_reload(_graded(spark, tables_dir, as_of), f"{reports}/graded")
    slate = store.write_and_reload(picks.accuracy_slate(graded, day, as_of), f"{reports}/slate")
    daily = store.write_and_reload(picks.accuracy_daily(graded), f"{reports}/daily")
    cumulative = store.write_and_reload(picks.accuracy_cumulative(daily), f"{reports}/cumulative")
    tiers = store.write_and_reload(picks.tier_accuracy(graded, day), f"{reports}/tier_accuracy")
    summary = store.write_and_reload(picks.tier_summary(graded, day), f"{reports}/tier_summary")

    def long(df: DataFrame, section: str, key, measures: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            key.cast("string").alias("row_key"),
            F.inline(
                F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
            ),
        )

    slate_key = F.concat_ws(" @ ", F.col("away_team"), F.col("home_team"))
    parts = [
        long(slate.withColumn("correct", F.col("correct").cast("int")), "slate", slate_key, ["yrfi_prob", "tier", "nrfi_prob", "nrfi_tier", "total", "correct"]),
        long(daily, "daily", F.col("game_date"), ["n_correct", "n_incorrect", "n_total"]),
        long(cumulative, "cumulative", F.col("game_date"), ["cum_correct", "cum_incorrect", "cum_total"]),
        long(tiers, "tier_accuracy", F.col("tier"), ["correct", "incorrect", "total", "accuracy_pct"]),
        long(summary, "tier_summary", F.col("tier"), ["daily_correct", "daily_incorrect", "daily_total", "rolling_correct", "rolling_incorrect", "rolling_total"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pick_quantile_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions tiered by the exact quantiles of their own probabilities."""
    rows = read_table(spark, tables_dir, "yrfi_picks").select("game_date", "away_team", "home_team", "yrfi_prob")
    return quantile_tiers(rows, "yrfi_prob", "quantile_tier", exact=True)


def pick_quantile_tiers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As pick_quantile_tiers with approximate (sketch) quantiles, for very large tables."""
    rows = read_table(spark, tables_dir, "yrfi_picks").select("game_date", "away_team", "home_team", "yrfi_prob")
    return quantile_tiers(rows, "yrfi_prob", "quantile_tier", exact=False)


def value_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions of the games the market lists, tiered, with the market total; written."""
    market = markets.latest_market_total(markets.event_totals_first(spread(read_table(spark, tables_dir, "odds_payloads"))))
    out = markets.value_targets(read_table(spark, tables_dir, "yrfi_picks"), market)
    return store.write_and_reload(out, store.location(spark, tables_dir, "tables", "value_targets"))


def value_bets(spark: SparkSession, tables_dir: str, day: dt.date = SEASON.as_of) -> DataFrame:
    """One day's games ranked by the expected value of a first-inning run bet; written."""
    props = markets.prop_quotes_from_feed(spread(read_table(spark, tables_dir, "odds_payloads")))
    out = markets.value_bets(read_table(spark, tables_dir, "yrfi_picks"), props, day)
    written = store.write_and_reload(out, store.location(spark, tables_dir, "tables", f"value_bets-{day}"))
    return written.orderBy(F.desc_nulls_last("model_ev"), "game_date", "away_team", "home_team")


def value_bets_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily value-bet comparison for every date with prop quotes."""
    props = markets.prop_quotes_from_feed(spread(read_table(spark, tables_dir, "odds_payloads")))
    return markets.value_bets(read_table(spark, tables_dir, "yrfi_picks"), props, None)


def value_bet_returns(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """What one unit on every past bet with positive expected value returned, per day and running."""
    ev = F.col("model_ev")
    bets = value_bets_history(spark, tables_dir).filter((F.col("game_date") < F.lit(as_of)) & ~F.isnan(ev) & (ev > 1e-9))
    return picks.settle_bets(bets, games.type_games(read_table(spark, tables_dir, "boxscores")))


def picks_calibration(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Reliability of stored predictions: per tenth of predicted probability, graded rows,
    mean prediction, observed first-inning run rate and Brier score."""
    return picks.calibration(_evaluable(spark, tables_dir, as_of), "yrfi_prob", "label")


def market_calibration(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Reliability of the first-inning prop market: the day-of quote per game (latest fetch, as
    in the value-bet comparison), its implied yes probability (margin kept) against the
    stored outcome of past games, per tenth of implied probability."""
    props = markets.prop_quotes_from_feed(spread(read_table(spark, tables_dir, "odds_payloads")))
    quotes = props.filter(F.col("fetched_date") == F.col("game_date"))
    latest = last_per_key(
        quotes.select(*picks.MATCHUP, "fetched_at", "payload_id", "event_pos", "yrfi_odds"),
        picks.MATCHUP,
        ["fetched_at", "payload_id", "event_pos"],
    )
    labels = picks.latest_labels(read_table(spark, tables_dir, "boxscores"))
    scored = latest.join(labels, picks.MATCHUP).filter(F.col("game_date") < F.lit(as_of)).select(
        implied_probability("yrfi_odds").alias("implied"), "label"
    )
    return picks.calibration(scored, "implied", "label")


def model_vs_market_by_month(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Is the model better than the market? Per month, on past games that have a stored
    prediction, a day-of prop quote (latest fetch per matchup) and a stored outcome: the
    Brier score of the prediction, of the quote's implied yes probability, and of that
    probability with the bookmaker's margin removed (yes / (yes + no))."""
    props = markets.prop_quotes_from_feed(spread(read_table(spark, tables_dir, "odds_payloads")))
    quotes = last_per_key(
        props.filter(F.col("fetched_date") == F.col("game_date")).select(
            *picks.MATCHUP, "fetched_at", "payload_id", "event_pos", "yrfi_odds", "nrfi_odds"
        ),
        picks.MATCHUP,
        ["fetched_at", "payload_id", "event_pos"],
    )
    preds = read_table(spark, tables_dir, "yrfi_picks").select(*picks.MATCHUP, "yrfi_prob").distinct()
    labels = picks.latest_labels(read_table(spark, tables_dir, "boxscores"))
    rows = (
        preds.join(quotes, picks.MATCHUP)
        .join(labels, picks.MATCHUP)
        .filter((F.col("game_date") < F.lit(as_of)) & F.col("label").isNotNull() & F.col("yrfi_prob").isNotNull())
    )
    yes, no = implied_probability("yrfi_odds"), implied_probability("nrfi_odds")
    y = F.col("label").cast("double")
    scored = rows.select(
        F.trunc("game_date", "month").alias("month"),
        ((F.col("yrfi_prob") - y) ** 2).alias("model_se"),
        ((yes - y) ** 2).alias("market_se"),
        ((F.try_divide(yes, yes + no) - y) ** 2).alias("fair_se"),
    )
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("model_se").alias("model_brier"),
        F.avg("market_se").alias("market_brier"),
        F.avg("fair_se").alias("market_fair_brier"),
    )

"""Splits, model fitting, scoring and pregame features."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.config import SEASON
from inningflow.functions.numbers import nan_to_null
from inningflow.operators import features as feats
from inningflow.operators import markets, odds_lines
from inningflow.operators.form import FEATURES, role_means
from inningflow.operators.games import class_balance, slate_or_latest, type_games
from inningflow.operators.metrics import classification_report, roc_auc
from inningflow.operators.quantiles import quantile_tiers
from inningflow.operators.split import stratified_split as _split
from inningflow.operators.split import stratified_split_approx as _split_approx
from inningflow.models import forest
from inningflow.plans.games import training_rows
from inningflow.plans.odds import odds_with_scores, patched_lines
from inningflow.sources import store
from inningflow.sources.tables import read_table, spread

SPLIT_COLUMNS = ["ingest_seq", "yrfi", "is_test"]
MARKET_FEATURES = ["spread_diff", "ml_diff", "log_odds_diff", "total"]
#: The score models leave out the total, so a line without one still gets predicted scores.
SCORE_FEATURES = MARKET_FEATURES[:3]
PREDICTION_COLUMNS = ["game_date", "away_team", "home_team", "total", "yrfi_prob", "yrfi_tier", "nrfi_prob", "nrfi_tier"]


def _typed(spark: SparkSession, tables_dir: str, keep_stored_label: bool = False) -> DataFrame:
    return type_games(read_table(spark, tables_dir, "boxscores"), keep_stored_label)


def model_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    return store.location(spark, tables_dir, "models", name)


# ---------------------------------------------------------------- splits


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 80/20 split of the pregame training set, keeping each label's share (seed 42)."""
    rows = training_rows(_typed(spark, tables_dir))
    return _split(rows, "yrfi", ["ingest_seq"], SEASON.test_fraction, SEASON.seed).select(*SPLIT_COLUMNS)


def stratified_split_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalable 80/20 split with approximately kept label shares (seed 42)."""
    rows = training_rows(_typed(spark, tables_dir))
    return _split_approx(rows, "yrfi", ["ingest_seq"], SEASON.test_fraction, SEASON.seed).select(*SPLIT_COLUMNS)


# ---------------------------------------------------------------- fitting


def fit_and_evaluate(
    spark: SparkSession,
    rows: DataFrame,
    features: list[str],
    label: str,
    save_to: str,
    reports_to: str | None = None,
) -> DataFrame:
    """Stratified 80/20 split, a forest fitted on the train rows only (never refitted), saved with
    its feature list; returns one row of held-out n_train, n_test, auc and accuracy.

    The split is written and read back so fitting iterates over stored rows, not over the
    windows and joins that produced them.
    """
    stored = store.write_and_reload(rows, f"{save_to}-rows")
    split = store.write_and_reload(_split(stored, label, ["ingest_seq"], SEASON.test_fraction, SEASON.seed), f"{save_to}-split")
    return fit_on_split(split, features, label, save_to, reports_to)[1]


def fit_on_split(split: DataFrame, features: list[str], label: str, save_to: str, reports_to: str | None) -> tuple[str, DataFrame]:
    """Fit on the train rows of a stored split, save the model and write its held-out report and
    the class balance; returns the model's version folder and the row of held-out quality."""
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    model = forest.forest_classifier(features, label).fit(train)
    version = forest.save_model(model, save_to)
    scored = forest.class_probability(model, test, "prob")
    if reports_to:
        labelled = scored.withColumn("predicted", (F.col("prob") >= 0.5).cast("int"))
        store.write_table(classification_report(labelled, label, "predicted"), f"{reports_to}/classification_report")
        store.write_table(class_balance(split.select(label), label), f"{reports_to}/class_balance")
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return version, forest.holdout_quality(scored, "prob", label, n_train)


def train_pregame_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the first-inning forest on the pregame training set and report held-out quality."""
    rows = training_rows(_typed(spark, tables_dir))
    return fit_and_evaluate(
        spark,
        rows,
        FEATURES,
        "yrfi",
        model_path(spark, tables_dir, "pregame"),
        store.location(spark, tables_dir, "reports", "pregame_model"),
    )


def train_pregame_model_without_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same forest on point-in-time form: an honest estimate of first-inning predictability."""
    rows = training_rows(_typed(spark, tables_dir), include_current=False)
    return fit_and_evaluate(
        spark,
        rows,
        FEATURES,
        "yrfi",
        model_path(spark, tables_dir, "pregame_point_in_time"),
        store.location(spark, tables_dir, "reports", "pregame_point_in_time_model"),
    )


def train_baseline_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the baseline forest on each side's whole-table mean first-inning runs."""
    rows = role_means(_typed(spark, tables_dir, keep_stored_label=True))
    return fit_and_evaluate(
        spark,
        rows,
        ["away_avg_1st", "home_avg_1st"],
        "yrfi",
        model_path(spark, tables_dir, "baseline"),
        store.location(spark, tables_dir, "reports", "baseline_model"),
    )


# ---------------------------------------------------------------- pregame scoring


def _day_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market totals per exact matchup from live odds, staged once so the features, their
    audit and the value targets all read the same small table."""
    market = markets.latest_market_total(markets.event_totals_first(spread(read_table(spark, tables_dir, "odds_payloads"))))
    return store.write_and_reload(market, store.location(spark, tables_dir, "staging", "market_totals"))


def pregame_features(typed: DataFrame, market: DataFrame, as_of: dt.date) -> DataFrame:
    return feats.matchup_features(typed, market, as_of)


def _features(spark: SparkSession, tables_dir: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    market = _day_market(spark, tables_dir)
    all_rows = pregame_features(_typed(spark, tables_dir), market, as_of)
    store.write_table(
        feats.missing_totals(all_rows, market, as_of), store.location(spark, tables_dir, "reports", f"missing_totals-{as_of}")
    )
    written = store.write_and_reload(feats.complete_features(all_rows), store.location(spark, tables_dir, "tables", "features"))
    return written, market


def build_pregame_features(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Scoring features for every known matchup and the day's market games; writes the features
    table and the audit of the day's matchups left without a total."""
    return _features(spark, tables_dir, as_of)[0]


def missing_totals_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """The day's matchups that got no market total, before incomplete rows are dropped."""
    market = _day_market(spark, tables_dir)
    return feats.missing_totals(pregame_features(_typed(spark, tables_dir), market, as_of), market, as_of)


def score_pregame(model, features: DataFrame) -> DataFrame:
    """Class-1 probability and tiers for rows with all four features, highest probability first."""
    complete = features.dropna(subset=FEATURES)
    scored = forest.class_probability(model, complete, "yrfi_prob")
    return markets.tiered(scored).select(*PREDICTION_COLUMNS)


def predict_pregame(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Score every matchup's pregame features with the saved classifier (a missing model is an
    error); writes the predictions and the value targets of games the market lists."""
    model = forest.load_model(model_path(spark, tables_dir, "pregame"))
    feats_df, market = _features(spark, tables_dir, as_of)
    preds = store.write_and_reload(score_pregame(model, feats_df), store.location(spark, tables_dir, "tables", "predictions"))
    store.write_table(
        markets.value_targets(preds, market),
        store.location(spark, tables_dir, "tables", "value_targets"),
    )
    return preds.orderBy(F.desc_nulls_last("yrfi_prob"), "game_date", "away_team", "home_team")


def predict_baseline(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Score one slate with the saved baseline model, the slate's own mean runs as features;
    writes the baseline predictions table."""
    model = forest.load_model(model_path(spark, tables_dir, "baseline"))
    typed = _typed(spark, tables_dir)
    slate = slate_or_latest(typed, as_of)
    away = slate.groupBy("away_team").agg(F.avg("away_1st").alias("away_avg_1st"))
    home = slate.groupBy("home_team").agg(F.avg("home_1st").alias("home_avg_1st"))
    rows = slate.join(away, "away_team").join(home, "home_team")
    scored = forest.class_probability(model, rows, "yrfi_prob").select(
        "ingest_seq", "game_date", "away_team", "home_team", "yrfi_prob"
    )
    out = store.write_and_reload(scored, store.location(spark, tables_dir, "tables", "baseline_predictions"))
    return out.orderBy(F.desc_nulls_last("yrfi_prob"), "ingest_seq")


# ---------------------------------------------------------------- market models


def train_ats_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the against-the-spread forest on the spread training rows; saved with its label
    encoding and feature list. One row: n_train, n_test, AUC of 'Home' and accuracy on test."""
    from inningflow.plans.odds import ats_training_set

    rows = ats_training_set(spark, tables_dir)
    path = model_path(spark, tables_dir, "ats")
    split = store.write_and_reload(
        _split(rows, "ats_winner", ["ingest_seq"], SEASON.test_fraction, SEASON.seed), f"{path}-split"
    )
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    model = forest.attach_decoder(forest.text_classifier(MARKET_FEATURES, "ats_winner").fit(train))
    forest.save_model(model, path)
    home_idx = list(model.stages[0].labelsArray[0]).index("Home") if "Home" in model.stages[0].labelsArray[0] else 1
    scored = model.transform(test).select(
        (F.col("ats_winner") == "Home").cast("int").alias("y"),
        vector_to_array("probability")[home_idx].alias("p_home"),
        (F.col("picked") == F.col("ats_winner")).alias("hit"),
    )
    auc = roc_auc(scored, "p_home", "y")
    quality = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.col("hit").cast("double")).alias("accuracy"))
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(quality).crossJoin(auc.select("auc")).select("n_train", "n_test", "auc", "accuracy")


def scoring_features(lines: DataFrame) -> DataFrame:
    """Market features as the scoring job computes them (NaN read as null):
    spread_diff = spread_home - spread_away, ml_diff = ml_home - ml_away,
    log_odds_diff = ln(ml_home/ml_away), null unless the ratio is positive."""
    ratio = F.try_divide(nan_to_null("ml_home"), nan_to_null("ml_away"))
    return lines.select(
        "*",
        (nan_to_null("spread_home") - nan_to_null("spread_away")).alias("spread_diff"),
        (nan_to_null("ml_home") - nan_to_null("ml_away")).alias("ml_diff"),
        F.when(ratio > 0, F.ln(ratio)).alias("log_odds_diff"),
    ).withColumn("total", nan_to_null("total"))


def train_market_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the over/under classifier and the home and away score regressors used by market
    picks, on scored odds lines; one row of held-out quality per model."""
    typed = _typed(spark, tables_dir)
    lines = scoring_features(patched_lines(read_table(spark, tables_dir, "odds_lines"), typed))
    rows = lines.dropna(subset=[*MARKET_FEATURES, "home_score", "away_score"]).withColumn(
        "total_side",
        F.when(F.col("home_score") + F.col("away_score") > F.col("total"), F.lit("Over")).otherwise(F.lit("Under")),
    )
    path = model_path(spark, tables_dir, "market_total")
    split = store.write_and_reload(
        _split(rows, "total_side", ["ingest_seq"], SEASON.test_fraction, SEASON.seed), f"{path}-split"
    )
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    totals = forest.attach_decoder(forest.text_classifier(MARKET_FEATURES, "total_side").fit(train))
    forest.save_model(totals, path)
    out = []
    t = totals.transform(test).select((F.col("picked") == F.col("total_side")).cast("double").alias("hit"))
    out.append(
        t.agg(F.lit("market_total").alias("model"), F.count(F.lit(1)).alias("n_test"), F.avg("hit").alias("accuracy"), F.lit(None).cast("double").alias("rmse"))
    )
    for side in ["home", "away"]:
        reg = forest.forest_regressor(SCORE_FEATURES, f"{side}_score").fit(train.withColumn(f"{side}_score", F.col(f"{side}_score").cast("double")))
        forest.save_model(reg, model_path(spark, tables_dir, f"market_{side}_score"))
        err = reg.transform(test).select(((F.col("prediction") - F.col(f"{side}_score")) ** 2).alias("se"))
        out.append(
            err.agg(F.lit(f"market_{side}_score").alias("model"), F.count(F.lit(1)).alias("n_test"), F.lit(None).cast("double").alias("accuracy"), F.sqrt(F.avg("se")).alias("rmse"))
        )
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    result = out[0].unionByName(out[1]).unionByName(out[2])
    return result.crossJoin(n_train).select("model", "n_train", "n_test", "accuracy", "rmse")


MARKET_MODELS = ["ats", "market_total", "market_home_score", "market_away_score"]
MARKET_OUTPUT = [
    "ingest_seq",
    "game_date",
    "home_team",
    "away_team",
    "spread_diff",
    "ml_diff",
    "log_odds_diff",
    "model_ats_pick",
    "ats_confidence",
    "model_total_pick",
    "total_confidence",
    "predicted_home_score",
    "predicted_away_score",
    "ats_tier",
    "total_tier",
]


def load_market_models(spark: SparkSession, tables_dir: str) -> dict:
    """All four market models; raises ModelNotFound naming the first one missing."""
    return {name: forest.load_model(model_path(spark, tables_dir, name)) for name in MARKET_MODELS}


def applied(rows: DataFrame, model, features: dict[str, Column], outputs: dict[str, Column]) -> DataFrame:
    """`rows` with a model's outputs, null where one of the model's own features is null."""
    complete = reduce(and_, [F.col(f).isNotNull() for f in features])
    named = rows.select(F.struct("*").alias("line"), *[c.alias(f) for f, c in features.items()])
    return model.transform(named).select("line.*", *[F.when(complete, c).alias(n) for n, c in outputs.items()])


def score_markets(models: dict, patched: DataFrame, staging: str) -> DataFrame:
    """Spread and total picks with confidences, predicted scores and quantile tiers per line.

    Each model gets the features it was fitted on: the spread model those of its training set,
    the others the scoring features. The models are applied in one pass over the lines, whose
    result is written to `staging`; the exact quantiles of the confidences are then taken from
    the stored rows.
    """
    confidence = F.array_max(vector_to_array("probability"))
    lines = scoring_features(patched)
    market = {f: F.col(f) for f in MARKET_FEATURES}
    score = {f: F.col(f) for f in SCORE_FEATURES}
    out = applied(lines, models["ats"], odds_lines.ats_features(), {"model_ats_pick": F.col("picked"), "ats_confidence": confidence})
    out = applied(out, models["market_total"], market, {"model_total_pick": F.col("picked"), "total_confidence": confidence})
    for side in ("home", "away"):
        out = applied(out, models[f"market_{side}_score"], score, {f"predicted_{side}_score": F.col("prediction")})
    stored = store.write_and_reload(out.select(*[c for c in MARKET_OUTPUT if not c.endswith("_tier")]), staging)
    for market_name in ("ats", "total"):
        stored = quantile_tiers(stored, f"{market_name}_confidence", f"{market_name}_tier")
    return stored.select(*MARKET_OUTPUT)


def predict_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick spread and total sides for every stored odds line with the saved market models
    (a missing model is an error raised before anything is written); writes the predictions."""
    models = load_market_models(spark, tables_dir)
    typed = _typed(spark, tables_dir)
    patched = store.write_and_reload(
        patched_lines(read_table(spark, tables_dir, "odds_lines"), typed),
        store.location(spark, tables_dir, "tables", "patched_market_scores"),
    )
    out = score_markets(models, patched, store.location(spark, tables_dir, "staging", "market_scores"))
    return store.write_and_reload(out, store.location(spark, tables_dir, "tables", "market_predictions"))


def _tier_quality(lines: DataFrame, market: str, side: str, margin: Column) -> DataFrame:
    """Quality per tier of one market's picks. `side` wins where `margin` is above zero, the other
    side below; zero is a push. Tiers without lines are listed too."""
    tiered = quantile_tiers(lines, f"{market}_confidence", "tier")
    hit = F.when(margin != 0, (F.col(f"{market}_pick") == side) == (margin > 0))
    error = lambda who: F.avg(F.abs(F.col(f"predicted_{who}_score") - F.col(f"{who}_score")))
    found = tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(hit).alias("n_hits"), F.count_if(~hit).alias("n_misses"),
        error("home").alias("home_score_mae"), error("away").alias("away_score_mae"),
    )
    tiers = lines.sparkSession.range(1, 6).select(F.col("id").cast("int").alias("tier"))
    return tiers.join(found, "tier", "left").fillna(0, ["n_lines", "n_hits", "n_misses"]).select(
        F.lit(market).alias("market"), "tier", "n_lines", "n_hits", "n_misses",
        F.try_divide("n_hits", F.col("n_hits") + F.col("n_misses")).alias("hit_rate"), "home_score_mae", "away_score_mae",
    )


def market_picks_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of market picks per confidence tier: hit rates of spread and total picks
    and mean absolute errors of the predicted scores.

    A fifth of the lines with final scores is held out; the four models are fitted on the rest,
    all with the features of the spread model, so every held-out line gets its picks. Writes the
    split and the held-out predictions.
    """
    rows = odds_lines.ats_rows(odds_with_scores(spark, tables_dir)).withColumns({
        "total_side": F.when(F.col("home_score") + F.col("away_score") > F.col("total"), "Over").otherwise("Under"),
        "home_score": F.col("home_score").cast("double"),
        "away_score": F.col("away_score").cast("double"),
    })
    folder = store.location(spark, tables_dir, "reports", "market_picks_quality")
    split = store.write_and_reload(_split(rows, "ats_winner", ["ingest_seq"], SEASON.test_fraction, SEASON.seed), f"{folder}-split")
    train, out = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    features = {f: F.col(f) for f in MARKET_FEATURES}
    confidence = F.array_max(vector_to_array("probability"))
    for market, label in (("spread", "ats_winner"), ("total", "total_side")):
        model = forest.attach_decoder(forest.text_classifier(MARKET_FEATURES, label).fit(train))
        out = applied(out.drop(label), model, features, {f"{market}_pick": F.col("picked"), f"{market}_confidence": confidence})
    for side in ("home", "away"):
        model = forest.forest_regressor(MARKET_FEATURES, f"{side}_score").fit(train)
        out = applied(out, model, features, {f"predicted_{side}_score": F.col("prediction")})
    lines = store.write_and_reload(out, folder)
    covered = F.col("home_score") + F.col("spread_diff") - F.col("away_score")
    over = F.col("home_score") + F.col("away_score") - F.col("total")
    return _tier_quality(lines, "spread", "Home", covered).union(_tier_quality(lines, "total", "Over", over))


# ---------------------------------------------------------------- fit where needed, then score


def ensure_models(spark: SparkSession, tables_dir: str, fits: dict[str, Callable[[SparkSession, str], DataFrame]]) -> None:
    """Run the fitting job of every model name that has no saved model yet."""
    for name, fit in fits.items():
        if store.current_version(spark, model_path(spark, tables_dir, name)) is None:
            fit(spark, tables_dir)


MARKET_FITS = {"ats": train_ats_model, "market_total": train_market_models}


def fit_and_predict_pregame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`predict_pregame`, fitting its model first if none is saved."""
    ensure_models(spark, tables_dir, {"pregame": train_pregame_model})
    return predict_pregame(spark, tables_dir)


def fit_and_predict_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`predict_baseline`, fitting its model first if none is saved."""
    ensure_models(spark, tables_dir, {"baseline": train_baseline_model})
    return predict_baseline(spark, tables_dir)


def fit_and_predict_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`predict_markets`, fitting the market models first where none are saved."""
    ensure_models(spark, tables_dir, MARKET_FITS)
    return predict_markets(spark, tables_dir)

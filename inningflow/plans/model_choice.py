"""Market models with different feature lists, compared on later games; the best ones are kept."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.config import SEASON
from inningflow.models import forest
from inningflow.operators.columns import ensure_features
from inningflow.plans.models import MARKET_FEATURES, applied, model_path, scoring_features
from inningflow.plans.odds import patched_lines
from inningflow.operators.games import type_games
from inningflow.sources import store
from inningflow.sources.tables import read_table

FEATURE_LISTS = {"all": MARKET_FEATURES, "lines": ["spread_diff", "total"], "prices": ["ml_diff", "log_odds_diff"]}
SIDES, SCORES = ("spread", "total"), ("home_score", "away_score")


def feature_list(model: PipelineModel) -> list[str]:
    """The feature columns that a fitted pipeline was given."""
    return next(s.getInputCols() for s in model.stages if isinstance(s, VectorAssembler))


def score(rows: DataFrame, model: PipelineModel, out: str) -> DataFrame:
    """`rows` with `out`, what a fitted model picks or predicts from its own feature list.

    A listed feature that the table lacks counts as 0. A row with a null feature gets null.
    """
    names = feature_list(model)
    picked = F.col("picked" if hasattr(model.stages[-1], "getLabels") else "prediction")
    return applied(ensure_features(rows, names), model, {f: F.col(f) for f in names}, {out: picked}).select(*rows.columns, out)


def _targets() -> dict[str, Column]:
    home, away = F.col("home_score"), F.col("away_score")
    return {
        "spread_side": F.when(home + F.col("spread_home") > away, "Home").otherwise("Away"),
        "total_side": F.when(home + away > F.col("total"), "Over").otherwise("Under"),
    }


def _fit(train: DataFrame, target: str, features: list[str]) -> PipelineModel:
    vector = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    if target in SCORES:
        return Pipeline(stages=[vector, LinearRegression(labelCol=target)]).fit(train)
    label = StringIndexer(inputCol=f"{target}_side", outputCol="_side", stringOrderType="alphabetAsc", handleInvalid="keep")
    return forest.attach_decoder(Pipeline(stages=[label, vector, LogisticRegression(labelCol="_side")]).fit(train))


def choose_market_models(spark: SparkSession, tables_dir: str, split: dt.date = dt.date(2026, 6, 1), before: dt.date = SEASON.as_of) -> DataFrame:
    """Fit every target with every feature list on lines before `split`, judge them on the later ones
    and keep the best model per target; one row per target and list.

    `error` is the share of wrong sides or the mean absolute error of a score; `baseline_error` is
    that of always guessing the training lines' commoner side or mean score. Kept models are saved
    as `chosen_<target>`, and `score` applies them, or any other, without knowing their features.
    """
    lines = scoring_features(patched_lines(read_table(spark, tables_dir, "odds_lines"), type_games(read_table(spark, tables_dir, "boxscores"))))
    usable = lines.filter(F.col("game_date") < F.lit(before)).dropna(subset=[*SCORES, *MARKET_FEATURES]).withColumns(_targets())
    folder = store.location(spark, tables_dir, "reports", "choose_market_models")
    rows = store.write_and_reload(usable.withColumns({s: F.col(s).cast("double") for s in SCORES}), f"{folder}-rows")
    train, test = (rows.filter(c) for c in (F.col("game_date") < F.lit(split), F.col("game_date") >= F.lit(split)))

    common = lambda side: F.mode(side, True).alias(side)
    learnt = train.agg(F.count("*").alias("n_train"), common("spread_side"), common("total_side"), *[F.avg(s).alias(s) for s in SCORES]).first()
    tried = [(t, name) for t in (*SIDES, *SCORES) for name in FEATURE_LISTS]
    models = {}
    if learnt.n_train:
        with ThreadPool(4) as pool:
            models = dict(zip(tried, pool.map(lambda x: _fit(train, x[0], FEATURE_LISTS[x[1]]), tried)))

    def miss(target: str, guess: Column) -> Column:
        return F.avg(F.abs(guess - F.col(target)) if target in SCORES else (guess != F.col(f"{target}_side")).cast("double"))

    judged = test
    for (target, name), model in models.items():
        judged = score(judged, model, f"{target}_by_{name}")
    baseline = {t: F.lit(learnt[t if t in SCORES else f"{t}_side"]) for t in (*SIDES, *SCORES)}
    errors = [miss(t, F.col(f"{t}_by_{name}")).alias(f"{t}_by_{name}") for t, name in models]
    found = judged.agg(F.count("*").alias("n_test"), *errors, *[miss(t, g).alias(t) for t, g in baseline.items() if learnt.n_train]).first().asDict()

    result = []
    for target in (*SIDES, *SCORES):
        ranked = sorted((found[f"{target}_by_{n}"], n) for n in FEATURE_LISTS if found.get(f"{target}_by_{n}") is not None)
        if ranked:
            forest.save_model(models[target, ranked[0][1]], model_path(spark, tables_dir, f"chosen_{target}"))
        for name in FEATURE_LISTS:
            chosen = bool(ranked) and name == ranked[0][1]
            result.append((target, name, learnt.n_train, found["n_test"], found.get(f"{target}_by_{name}"), found.get(target), chosen))
    return spark.createDataFrame(result, "target string, feature_list string, n_train bigint, n_test bigint, error double, baseline_error double, chosen boolean")

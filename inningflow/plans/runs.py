"""End-to-end runs: the daily first-inning run and the market-picks run.

Stages run in order inside one Spark application. Each stage's output is written as a new
table version and recorded for the run (see `inningflow.plans.runner`), so a failure stops
the run, earlier tables stay intact, and calling the run again resumes at the failed stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.config import SEASON
from inningflow.models import forest
from inningflow.operators import features as feats
from inningflow.operators import markets, odds_lines
from inningflow.operators.form import FEATURES
from inningflow.operators.games import type_games
from inningflow.operators.split import stratified_split
from inningflow.plans import models as M
from inningflow.plans.games import refreshed_games, training_rows
from inningflow.plans.odds import refreshed_odds
from inningflow.plans.runner import StageRun
from inningflow.sources import store
from inningflow.sources.tables import read_table, spread


def daily_yrfi_run(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of, run_name: str | None = None
) -> DataFrame:
    """Refresh games (yesterday to tomorrow), rebuild the training set, refit the forest, build
    features, then score and tier every matchup. Returns the predictions, best first.

    Stages: games, training, split, model, features (with its audit), predictions and value
    targets. Every stage reads the outputs this run recorded, never an older table.
    """
    run = StageRun(spark, tables_dir, run_name or f"daily-{as_of}")
    start, end = as_of - dt.timedelta(days=1), as_of + dt.timedelta(days=1)
    games = run.table("games", "games", lambda: refreshed_games(spark, tables_dir, start, end))
    training = run.table("training", "training", lambda: training_rows(games.drop("is_played")))
    split = run.table(
        "split",
        "training_split",
        lambda: stratified_split(training, "yrfi", ["ingest_seq"], SEASON.test_fraction, SEASON.seed),
    )
    model_dir = M.model_path(spark, tables_dir, "pregame")
    version = run.artifact(
        "model",
        lambda: M.fit_on_split(split, FEATURES, "yrfi", model_dir, store.location(spark, tables_dir, "reports", "pregame_model"))[0],
    )
    model = forest.PipelineModel.load(version)
    market = run.table(
        "market",
        "market_totals",
        lambda: markets.latest_market_total(markets.event_totals_first(spread(read_table(spark, tables_dir, "odds_payloads")))),
    )
    all_rows = feats.matchup_features(games, market, as_of)
    run.table("audit", f"missing_totals-{as_of}", lambda: feats.missing_totals(all_rows, market, as_of))
    features = run.table("features", "features", lambda: feats.complete_features(all_rows))
    preds = run.table("predictions", "predictions", lambda: M.score_pregame(model, features))
    run.table("value_targets", "value_targets", lambda: markets.value_targets(preds, market))
    run.finish()
    return preds.orderBy(F.desc_nulls_last("yrfi_prob"), "game_date", "away_team", "home_team")


def market_picks_run(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SEASON.start,
    end: dt.date = SEASON.end,
    as_of: dt.date = SEASON.as_of,
    update_existing: bool = False,
    run_name: str | None = None,
) -> DataFrame:
    """Backfill odds, attach scores, patch missing scores, then score spreads, totals and scores.

    The saved market models are loaded first, so a missing model fails the run before anything
    is written. Returns one prediction row per line of the refreshed odds table.
    """
    models = M.load_market_models(spark, tables_dir)
    run = StageRun(spark, tables_dir, run_name or f"market-{start}-{end}-{as_of}-{update_existing}")
    typed = type_games(read_table(spark, tables_dir, "boxscores"))
    odds = run.table(
        "odds", "odds_lines", lambda: refreshed_odds(spark, tables_dir, start, end, as_of, update_existing)
    )
    scored = run.table("odds_with_scores", "odds_with_scores", lambda: odds_lines.odds_with_scores(odds, typed))
    patched = run.table("patched", "patched_market_scores", lambda: odds_lines.patch_scores(scored, typed))
    preds = run.table("predictions", "market_predictions", lambda: M.score_markets(models, patched, f"{run.root}/market_scores"))
    run.finish()
    return preds.select(*[c for c in M.MARKET_OUTPUT if c != "ingest_seq"])


def fit_and_pick_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`market_picks_run`, fitting the market models first where none are saved."""
    M.ensure_models(spark, tables_dir, M.MARKET_FITS)
    return market_picks_run(spark, tables_dir)

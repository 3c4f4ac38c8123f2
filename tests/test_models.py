"""Splits, model fitting, scoring and the end-to-end runs."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from inningflow.plans.runner import StageRun
from inningflow.plans import games, models, odds, reports, runs
from inningflow.sources import store


def test_split_jobs(spark, sf001):
    exact = models.stratified_split(spark, sf001)
    assert exact.count() == games.build_training_set(spark, sf001).count()
    approx = models.stratified_split_approx(spark, sf001).collect()
    assert {r.is_test for r in approx} == {True, False}


def test_pick_quantile_jobs(spark, sf001):
    assert models.stratified_split is not None
    assert reports.pick_quantile_tiers(spark, sf001).count() == reports.pick_quantile_tiers_approx(spark, sf001).count()


@pytest.fixture(scope="module")
def pregame(spark, sf001):
    return models.train_pregame_model(spark, sf001).collect()[0]


def test_train_without_leakage_is_honest(spark, sf001, pregame):
    honest = models.train_pregame_model_without_leakage(spark, sf001).collect()[0]
    assert honest.n_train + honest.n_test == games.training_set_without_leakage(spark, sf001).count()
    assert honest.auc < 0.6 < pregame.auc


def test_predict_pregame(spark, sf001, pregame):
    preds = models.predict_pregame(spark, sf001)
    rows = preds.collect()
    feats = models.build_pregame_features(spark, sf001)
    assert {(r.game_date, r.away_team, r.home_team) for r in rows} == {
        (r.game_date, r.away_team, r.home_team) for r in feats.collect()
    }
    probs = [r.yrfi_prob for r in rows]
    assert probs == sorted(probs, reverse=True) and all(0 <= p <= 1 for p in probs)
    for r in rows:
        assert r.nrfi_prob == pytest.approx(1 - r.yrfi_prob)
        for p, t in ((r.yrfi_prob, r.yrfi_tier), (r.nrfi_prob, r.nrfi_tier)):
            assert t == (5 if p >= 0.8 else 4 if p >= 0.6 else 3 if p >= 0.4 else 2 if p >= 0.2 else 1)
    joined = feats.join(preds.select("game_date", "away_team", "home_team", "yrfi_prob"), ["game_date", "away_team", "home_team"])
    per_features = joined.groupBy("away_yrfi_rate", "away_avg_1st", "home_yrfi_rate", "home_avg_1st").agg(F.count_distinct("yrfi_prob").alias("k"))
    assert per_features.filter("k > 1").count() == 0


def test_baseline_model(spark, sf001):
    q = models.train_baseline_model(spark, sf001).collect()[0]
    assert q.n_train + q.n_test == games.role_means(spark, sf001).count()
    assert q.auc is None or 0 <= q.auc <= 1
    preds = models.predict_baseline(spark, sf001).collect()
    assert len(preds) == games.slate_or_latest(spark, sf001).count()
    assert [r.yrfi_prob for r in preds] == sorted((r.yrfi_prob for r in preds), reverse=True)


def test_market_picks_quality(spark, sf001):
    n = odds.ats_training_set(spark, sf001).count()
    rows = models.market_picks_quality(spark, sf001).collect()
    assert sorted((r.market, r.tier) for r in rows) == [(m, t) for m in ("spread", "total") for t in range(1, 6)]
    held = store.read_current(spark, store.location(spark, sf001, "reports", "market_picks_quality")).collect()
    assert len(held) == math.ceil(0.2 * n)
    results = {
        "spread": [(x.spread_pick == "Home", x.home_score + x.spread_diff - x.away_score) for x in held],
        "total": [(x.total_pick == "Over", x.home_score + x.away_score - x.total) for x in held],
    }
    for market, picks in results.items():
        own = [r for r in rows if r.market == market]
        assert sum(r.n_lines for r in own) == len(held)
        assert sum(r.n_hits for r in own) == sum(first == (margin > 0) for first, margin in picks if margin)
        assert sum(r.n_misses for r in own) == sum(first != (margin > 0) for first, margin in picks if margin)
        error = sum(r.home_score_mae * r.n_lines for r in own if r.n_lines)
        assert error == pytest.approx(sum(abs(x.predicted_home_score - x.home_score) for x in held))


def test_daily_run_matches_features(spark, sf001):
    first = runs.daily_yrfi_run(spark, sf001, run_name="test-daily")
    keys = {(r.game_date, r.away_team, r.home_team) for r in first.collect()}
    games_tbl = store.read_current(spark, store.location(spark, sf001, "tables", "games"))
    typed = games_tbl.drop("is_played")
    from inningflow.operators import features, markets
    market = markets.latest_market_total(markets.event_totals_first(spark.read.parquet(f"{sf001}/odds_payloads.parquet")))
    expected = features.complete_features(features.matchup_features(typed, market, models.SEASON.as_of))
    assert keys == {(r.game_date, r.away_team, r.home_team) for r in expected.collect()}
    assert store.read_current(spark, store.location(spark, sf001, "reports", "pregame_model", "classification_report")).count() > 0


def test_a_stopped_run_resumes_and_a_finished_one_starts_afresh(spark, sf001):
    built = []

    def stage(run, name, value):
        def build():
            built.append(name)
            if value is None:
                raise RuntimeError("made to fail")
            return spark.createDataFrame([(value,)], "v long")

        return run.table(name, f"test_{name}", build).first().v

    run = StageRun(spark, sf001, "test-resume")
    stage(run, "one", 1)
    with pytest.raises(RuntimeError):
        stage(run, "two", None)
    assert store.current_version(spark, store.location(spark, sf001, "tables", "test_two")) is None
    run = StageRun(spark, sf001, "test-resume")
    assert (stage(run, "one", 10), stage(run, "two", 2)) == (1, 2)
    run.finish()
    assert stage(StageRun(spark, sf001, "test-resume"), "one", 100) == 100
    assert built == ["one", "two", "two", "one"]


def test_predictions_fit_missing_models_first(spark, sf001):
    alias = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables")
    os.symlink(sf001, alias)
    assert models.fit_and_predict_baseline(spark, alias).count() > 0


def test_job_folder_does_not_depend_on_the_working_folder(spark, monkeypatch, tmp_path):
    here = store.dataset_root(spark, "hdfs://store/landing/yrfi")
    monkeypatch.chdir(tmp_path)
    assert store.dataset_root(spark, "hdfs://store/landing/yrfi/") == here

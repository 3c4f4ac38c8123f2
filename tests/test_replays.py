"""Replays of the season: daily refreshes, live settlement and models refitted week by week."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

import feed_oracles as FO
import stored_pages
from inningflow.plans import models, replay
from inningflow.sources import store
from inningflow.streaming import pages as stream_pages
from test_season import check

START, AS_OF, ONE = dt.date(2026, 3, 26), dt.date(2026, 7, 1), dt.timedelta(days=1)


def expected_ledger(tables):
    listed, landed = defaultdict(lambda: dt.date.max), defaultdict(list)
    for p in FO.load(tables, "scoreboard_payloads"):
        for game, day in FO.scoreboard_ids([p]):
            listed[game, day] = min(listed[game, day], p["fetched_at"].date())
    boxscores = stored_pages.boxscores(tables)
    for p in FO.load(tables, "boxscore_pages"):
        if p["page_id"] in boxscores:
            landed[p["game_id"]].append((p["fetched_at"], p["page_id"]))
    table, rows, day = {}, [], START
    while day <= AS_OF:
        batch = defaultdict(lambda: dt.date.min)
        for (game, requested), seen in listed.items():
            if abs(requested - day) <= ONE and seen <= day:
                batch[game] = max(batch[game], requested)
        new = changed = same = 0
        for game, requested in batch.items():
            pages = [p for p in landed[game] if p[0].date() <= day]
            if pages:
                row = (requested, *boxscores[max(pages)[1]].values())
                new, changed, same = new + (game not in table), changed + (game in table and table[game] != row), same + (table.get(game) == row)
                table[game] = row
        names = ["game_date", *next(iter(boxscores.values()))]
        played = sum(r[names.index("away_score")] is not None and r[names.index("home_score")] is not None for r in table.values())
        rows.append((day, new, changed, same, len(table), played))
        day += ONE
    return rows


def test_replay_daily_refreshes(spark, sf001):
    expected = expected_ledger(sf001)
    check(replay.replay_daily_refreshes(spark, sf001, end=dt.date(2026, 5, 10), days_per_commit=20), [r for r in expected if r[0] <= dt.date(2026, 5, 10)])
    check(replay.replay_daily_refreshes(spark, sf001), expected)  # goes on after the stop
    table = replay.MonthlyGames(spark, store.location(spark, sf001, "tables", f"replayed_games-{START}"))
    assert table.read().count() == expected[-1][4] and len(table.state["ledger"]) == 5
    assert json.loads(json.dumps(table.state))["through"] == AS_OF.isoformat()


def test_a_run_rewrites_only_the_months_it_changes(spark, tmp_path):
    table = replay.MonthlyGames(spark, str(tmp_path / "games"))
    page = lambda score: ("A", "B", "", "", score, score, 0, 0)
    schema = "run_date date, game_id long, game struct<game_date: date, away_team: string, home_team: string, away_record: string, home_record: string, away_score: int, home_score: int, away_1st: int, home_1st: int>"
    run = lambda day, games: table.apply(spark.createDataFrame([(day, i, (d, *page(s))) for i, d, s in games], schema), day, day)
    april, may = dt.date(2026, 4, 30), dt.date(2026, 5, 1)
    run(april, [(1, april, None), (2, may, None), (3, may, None)])
    before = dict(table.state["months"])
    run(may, [(1, april, None), (2, may, 4)])  # nothing new in April
    assert table.state["months"]["2026-04"] == before["2026-04"] and table.state["months"]["2026-05"] != before["2026-05"]
    run(may + ONE, [(1, may, 5)])  # moves to May: April is now empty
    assert list(table.state["months"]) == ["2026-05"]
    assert {(r.game_id, r.game.away_score) for r in table.read().collect()} == {(1, 5), (2, 4), (3, None)}
    assert [tuple(r)[1:] for r in table.ledger().orderBy("run_date").collect()] == [(3, 0, 0, 3, 0), (0, 1, 1, 3, 1), (0, 1, 0, 3, 2)]


def test_live_first_inning_settlement(spark, sf001):
    deciding = defaultdict(list)
    for r in stream_pages.parse_pages(spark.read.parquet(f"{sf001}/boxscore_pages.parquet")).filter("n_team_names >= 2").collect():
        cells = [r.away_cell, r.home_cell]
        if None in cells:
            continue
        numbers = [int(c) if c.isascii() and c.isdigit() else None for c in cells]
        if any(numbers) or None not in numbers:
            deciding[r.game_id].append((r.fetched_at, r.page_id, int(any(numbers)), r))
    picks = {(p["game_date"], p["away_team"], p["home_team"]): p["yrfi_prob"] for p in FO.load(sf001, "yrfi_picks")}
    expected = []
    for game, pages in deciding.items():
        first, last = min(pages, key=lambda p: p[:2]), max(pages, key=lambda p: p[:2])
        key = (first[3].requested_date, first[3].away_team, first[3].home_team)
        prob = picks.get(key)
        correct = None if key not in picks else prob is not None and (prob >= 0.5) == bool(first[2])
        expected.append((game, *key, first[0], first[2], first[2] != last[2], prob, correct))
    check(stream_pages.live_first_inning_settlement(spark, sf001), expected)
    check(stream_pages.live_first_inning_settlement(spark, sf001), expected)  # nothing new has landed


def test_settlement_does_not_depend_on_batches(spark, sf001, tmp_path):
    whole = stream_pages.live_first_inning_settlement(spark, sf001).collect()
    spark.read.parquet(f"{sf001}/boxscore_pages.parquet").repartition(3, "page_id").write.parquet(f"{tmp_path}/boxscore_pages.parquet")
    spark.read.parquet(f"{sf001}/yrfi_picks.parquet").write.parquet(f"{tmp_path}/yrfi_picks.parquet")
    check(stream_pages.live_first_inning_settlement(spark, str(tmp_path), files_per_batch=1), map(tuple, whole))

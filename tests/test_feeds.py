"""Landed-response and page jobs against brute-force Python readers of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

import feed_oracles as FO
import stored_pages
from compare import diff_message, norm_rows
from inningflow.plans import games, odds, reports

AS_OF = dt.date(2026, 7, 1)


def check(df, cols, expected):
    got = norm_rows([tuple(r) for r in df.select(*cols).collect()])
    exp = norm_rows(expected)
    assert got == exp, diff_message(got, exp)


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_scoreboard_game_ids(spark, tables):
    exp = FO.scoreboard_ids(FO.load(tables, "scoreboard_payloads"))
    check(games.scoreboard_game_ids(spark, tables), ["game_id", "requested_date"], list(exp))


def test_flatten_odds_quotes(spark, tables):
    exp = FO.flatten(FO.load(tables, "odds_payloads"))
    cols = ["payload_id", "event_pos", "event_id", "home_team", "away_team", "commence_time", "book_pos", "book_key",
            "book_title", "market_pos", "market_key", "outcome_pos", "outcome_name", "price", "point"]
    check(odds.flatten_odds_quotes(spark, tables), cols, exp)


def test_book_coverage(spark, tables):
    rows = [r for r in FO.flatten(FO.load(tables, "odds_payloads")) if r[7] is not None and r[10] is not None]
    groups = {}
    for r in rows:
        g = groups.setdefault((r[7], r[10]), [set(), set(), 0])
        g[0].add((r[0], r[1]))
        g[1].add(r[0])
        g[2] += 1
    exp = [(k[0], k[1], len(v[0]), len(v[1]), v[2]) for k, v in groups.items()]
    check(odds.book_coverage(spark, tables), ["book_key", "market_key", "n_events", "n_payloads", "n_outcomes"], exp)


def test_pick_book_lines(spark, tables):
    exp = FO.book_lines(FO.load(tables, "odds_payloads"), FO.load(tables, "bookmakers"))
    cols = ["payload_id", "event_pos", "game_date", "home_team", "away_team", "bookmaker_used", "ml_away", "ml_home",
            "spread_away", "spread_away_odds", "spread_home", "spread_home_odds", "total", "over_odds", "under_odds"]
    check(odds.pick_book_lines(spark, tables), cols, exp)


def test_odds_snapshot_as_of(spark, tables):
    exp = FO.snapshot(FO.load(tables, "odds_payloads"), AS_OF)
    check(odds.odds_snapshot_as_of(spark, tables), ["league", "requested_date", "payload_id", "snapshot_time", "kind"], exp)


def test_event_totals(spark, tables):
    payloads = FO.load(tables, "odds_payloads")
    check(
        odds.ingest_event_totals(spark, tables),
        ["payload_id", "event_pos", "fetched_at", "game_date", "away_team", "home_team", "total"],
        FO.event_totals(payloads, "first"),
    )
    check(
        odds.ingest_slate_totals(spark, tables),
        ["payload_id", "event_pos", "fetched_at", "game_date", "away_team", "home_team", "start_time", "total"],
        FO.event_totals(payloads, "last"),
    )


def test_prop_quotes_from_feed_and_value_bets(spark, tables):
    payloads = FO.load(tables, "odds_payloads")
    exp = FO.props(payloads)
    cols = ["payload_id", "event_pos", "fetched_at", "fetched_date", "commence_time", "game_date", "away_team",
            "home_team", "yrfi_odds", "nrfi_odds"]
    check(odds.prop_quotes_from_feed(spark, tables), cols, exp)
    implied = [(r[0], r[1], r[5], r[6], r[7], r[8], r[9], FO.implied(r[8]), FO.implied(r[9]),
                FO.implied(r[8]) + FO.implied(r[9]) - 1) for r in exp]
    check(
        odds.market_implied_probabilities(spark, tables),
        ["payload_id", "event_pos", "game_date", "away_team", "home_team", "yrfi_odds", "nrfi_odds", "yes_prob", "no_prob", "overround"],
        implied,
    )
    picks = FO.load(tables, "yrfi_picks")
    vcols = ["game_date", "away_team", "home_team", "yrfi_prob", "yrfi_odds", "market_yrfi_prob", "model_ev"]
    check(reports.value_bets(spark, tables), vcols, FO.value_bets(picks, exp, AS_OF))
    check(reports.value_bets_history(spark, tables), vcols, FO.value_bets(picks, exp, None))


def test_value_bets_are_ranked(spark, sf001):
    evs = [r.model_ev for r in reports.value_bets_history(spark, sf001).collect()]
    present = [e for e in evs if e is not None]
    assert present == sorted(present, reverse=True)


def test_value_targets(spark, tables):
    totals = FO.event_totals(FO.load(tables, "odds_payloads"), "first")
    latest = {}
    for pid, ei, fetched_at, gdate, away, home, total in totals:
        key = (gdate, away, home)
        if key not in latest or (fetched_at, pid, ei) > latest[key][0]:
            latest[key] = ((fetched_at, pid, ei), total)

    def tier(p):
        if p is None:
            return 1
        return 5 if p >= 0.8 else 4 if p >= 0.6 else 3 if p >= 0.4 else 2 if p >= 0.2 else 1

    exp = []
    for gdate, away, home, total, prob in {
        (p["game_date"], p["away_team"], p["home_team"], p["total"], p["yrfi_prob"]) for p in FO.load(tables, "yrfi_picks")
    }:
        if (gdate, away, home) in latest:
            mt = latest[(gdate, away, home)][1]
            nrfi = None if prob is None else 1.0 - prob
            exp.append((gdate, away, home, mt if mt is not None else total, prob, tier(prob), nrfi, tier(nrfi)))
    cols = ["game_date", "away_team", "home_team", "total", "yrfi_prob", "yrfi_tier", "nrfi_prob", "nrfi_tier"]
    check(reports.value_targets(spark, tables), cols, exp)


def _pages(tables):
    return FO.load(tables, "boxscore_pages")


def test_every_page_is_a_game_or_a_reject(spark, tables):
    games_read, rejects = games.extract_boxscores(spark, tables), games.boxscore_rejects(spark, tables)
    assert sorted(r.page_id for r in games_read.select("page_id").union(rejects.select("page_id")).collect()) == sorted(
        p["page_id"] for p in _pages(tables)
    )
    assert rejects.filter("reject_reason is null or reject_reason = ''").count() == 0


def test_late_scoring_corrections(spark, tables):
    versions, boxscores = {}, stored_pages.boxscores(tables)
    for p in _pages(tables):
        if p["requested_date"] >= AS_OF:
            continue
        r = boxscores.get(p["page_id"])
        if r is None or r["away_score"] is None or r["home_score"] is None:
            continue
        versions.setdefault(p["game_id"], []).append(((p["fetched_at"], p["page_id"]), (r["away_1st"], r["home_1st"])))
    exp = []
    for gid, vs in versions.items():
        pairs = {v for _, v in vs}
        if len(pairs) < 2:
            continue
        latest = max(vs)[1]
        exp.append((gid, len(pairs), min(k[0] for k, _ in vs), max(k[0] for k, _ in vs), latest[0], latest[1],
                    1 if latest[0] + latest[1] > 0 else 0))
    cols = ["game_id", "n_versions", "first_fetched_at", "last_fetched_at", "latest_away_1st", "latest_home_1st", "latest_yrfi"]
    check(games.late_scoring_corrections(spark, tables), cols, exp)


def test_best_prop_price(spark, tables):
    cols = ["page_id", "row_pos", "book_pos", "game_date", "away_team", "home_team", "book", "yrfi_odds", "nrfi_odds"]
    rows = [tuple(r) for r in odds.extract_prop_quotes(spark, tables).select(*cols).collect()]
    best = {}
    for _, _, _, d, away, home, book, y, n in rows:
        g = best.setdefault((d, away, home), [])
        g.append((y, book, n))
    exp = []
    for (d, away, home), qs in best.items():
        top = max(q[0] for q in qs)
        exp.append((d, away, home, top, min(q[1] for q in qs if q[0] == top), max(q[2] for q in qs),
                    len({q[1] for q in qs}), len(qs)))
    bcols = ["game_date", "away_team", "home_team", "best_yrfi_odds", "best_book", "best_nrfi_odds", "n_books", "n_quotes"]
    check(odds.best_prop_price_by_game(spark, tables), bcols, exp)


def test_every_page_once(spark, sf001):
    n_pages = len(_pages(sf001))
    n = games.extract_boxscores(spark, sf001).count() + games.boxscore_rejects(spark, sf001).count()
    assert n == n_pages
    assert Counter(r.page_id for r in games.extract_boxscores(spark, sf001).select("page_id").collect()).most_common(1)[0][1] == 1


def test_market_calibration(spark, tables):
    latest = {}
    for pid, ei, fetched_at, fdate, start, gdate, away, home, yes, no in FO.props(FO.load(tables, "odds_payloads")):
        if fdate != gdate:
            continue
        k = (gdate, away, home)
        if k not in latest or (fetched_at, pid, ei) > latest[k][0]:
            latest[k] = ((fetched_at, pid, ei), yes)
    labels = {}
    for r in FO.load(tables, "boxscores"):
        k = (r["game_date"], r["away_team"].strip(), r["home_team"].strip())
        if k not in labels or r["ingest_seq"] > labels[k][0]:
            labels[k] = (r["ingest_seq"], r["yrfi"])
    groups = {}
    for k, (_, o) in latest.items():
        if k in labels and labels[k][1] is not None and k[0] < AS_OF:
            p, y = FO.implied(o), labels[k][1]
            groups.setdefault(min(int(p * 10), 9), []).append((p, y))
    exp = [(b, b / 10, len(v), sum(p for p, _ in v) / len(v), sum(y for _, y in v) / len(v),
            sum((p - y) ** 2 for p, y in v) / len(v)) for b, v in groups.items()]
    check(reports.market_calibration(spark, tables), ["bucket", "prob_low", "n", "mean_prob", "actual_rate", "brier"], exp)


def test_model_vs_market_by_month(spark, tables):
    latest = {}
    for pid, ei, fetched_at, fdate, start, gdate, away, home, yes, no in FO.props(FO.load(tables, "odds_payloads")):
        if fdate != gdate:
            continue
        k = (gdate, away, home)
        if k not in latest or (fetched_at, pid, ei) > latest[k][0]:
            latest[k] = ((fetched_at, pid, ei), yes, no)
    labels = {}
    for r in FO.load(tables, "boxscores"):
        k = (r["game_date"], r["away_team"].strip(), r["home_team"].strip())
        if k not in labels or r["ingest_seq"] > labels[k][0]:
            labels[k] = (r["ingest_seq"], r["yrfi"])
    months = {}
    for gdate, away, home, prob in {(p["game_date"], p["away_team"], p["home_team"], p["yrfi_prob"]) for p in FO.load(tables, "yrfi_picks")}:
        k = (gdate, away, home)
        if k not in latest or k not in labels or labels[k][1] is None or prob is None or gdate >= AS_OF:
            continue
        y = labels[k][1]
        q, n = FO.implied(latest[k][1]), FO.implied(latest[k][2])
        months.setdefault(gdate.replace(day=1), []).append(((prob - y) ** 2, (q - y) ** 2, (q / (q + n) - y) ** 2))
    exp = [(m, len(v), sum(a for a, _, _ in v) / len(v), sum(b for _, b, _ in v) / len(v), sum(c for _, _, c in v) / len(v))
           for m, v in months.items()]
    check(reports.model_vs_market_by_month(spark, tables), ["month", "n", "model_brier", "market_brier", "market_fair_brier"], exp)

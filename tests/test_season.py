"""Season-long tables against brute-force versions, and on made-up rows for the hard cases."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

import feed_oracles as FO
from compare import diff_message, norm_rows
from inningflow.operators import form, games as game_ops, results
from inningflow.plans import games, odds
from inningflow.sources import store
from test_upserts import latest_pages, typed

AS_OF = dt.date(2026, 7, 1)
DAY = dt.date(2026, 5, 1)


def check(df, expected):
    got, exp = norm_rows(map(tuple, df.collect())), norm_rows(expected)
    assert got == exp, diff_message(got, exp)


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def starts(tables):
    found = defaultdict(set)
    for p in FO.load(tables, "scoreboard_payloads"):
        try:
            doc = json.loads(p["body"])
        except ValueError:
            continue
        for e in (doc.get("events") or []) if isinstance(doc, dict) else []:
            if str(e.get("id", "")).isdigit():
                found[p["league"], FO.iso_utc(e.get("date"))].add(int(e["id"]))
    return found


def test_season_lines_with_results(spark, tables):
    payloads = {p["payload_id"]: p for p in FO.load(tables, "odds_payloads")}
    events = defaultdict(list)
    for line in FO.book_lines(list(payloads.values()), FO.load(tables, "bookmakers")):
        pid, pos, _, home, away, book, ml_away, ml_home, _, _, spread_home, _, total, *_ = line
        p = payloads[pid]
        event, time = FO.events_of(p["body"])[pos], p["snapshot_at"] or p["fetched_at"]
        start = FO.iso_utc(event.get("commence_time"))
        if event.get("id") is not None and start and time < start:
            events[p["league"], event["id"]].append(((time, p["fetched_at"], pid, pos), start, home, away, book, ml_home, ml_away, spread_home, total))
    listed, pages, expected = starts(tables), latest_pages(tables), []
    fits = lambda full, name: full.lower().strip() == name.lower().strip() or full.lower().strip().endswith(" " + name.lower().strip())
    for (league, event), lines in events.items():
        first, last = min(lines), max(lines)
        _, start, home, away, book, ml_home, ml_away, spread_home, total = last
        found = [(g, pages[g]) for g in listed[league, start] if g in pages and fits(pages[g]["home_team"], home) and fits(pages[g]["away_team"], away)]
        game, page = found[0] if len(found) == 1 else (None, {"home_team": home, "away_team": away, "home_score": None, "away_score": None})
        scores = (page["home_score"], page["away_score"]) if FO.ny_date(start) < AS_OF else (None, None)
        expected.append((league, event, game, FO.ny_date(start), start, page["home_team"], page["away_team"], book, first[5], first[8], ml_home, ml_away, spread_home, total, *scores))
    assert any(r[2] for r in expected)
    check(odds.season_lines_with_results(spark, tables), expected)


def test_events_find_their_game_or_none(spark):
    noon, night = dt.datetime(2026, 5, 1, 16), dt.datetime(2026, 5, 2, 1)
    line = lambda event, start, home, away, hours, ml: (1, event, start - dt.timedelta(hours=hours), start, 0, hours, start, home, away, "Book", ml, 2.0, -1.5, 8.5)
    lines = spark.createDataFrame(
        [
            ("L", *line("first", noon, " owls ", "Bay Rays", 9, 1.5)[1:]), ("L", *line("first", noon, "Owls", "Bay Rays", 2, 1.7)[1:]),
            ("L", *line("first", noon, "Owls", "Bay Rays", -1, 9.9)[1:]),  # after the start
            ("L", *line("second", night, "OWLS", "Rays", 3, 1.6)[1:]),
            ("L", *line("two fit", noon, "Hawks", "Jays", 3, 1.6)[1:]),
            ("L", *line("none fits", noon, "wls", "Bay Rays", 3, 1.6)[1:]), ("M", *line("first", noon, "Owls", "Bay Rays", 3, 1.6)[1:]),
        ],
        "league string, event_id string, snapshot_time timestamp_ntz, fetched_at timestamp_ntz, payload_id int, event_pos int, commence_time timestamp_ntz, "
        "home_team string, away_team string, bookmaker_used string, ml_home double, ml_away double, spread_home double, total double",
    )
    known = [(1, "Port Owls", "Bay Rays"), (2, "Port Owls", "Bay Rays"), (3, "East Hawks", "Old Jays"), (4, "West Hawks", "New Jays")]
    listed = spark.createDataFrame([("L", 1, noon), ("L", 2, night), ("L", 3, noon), ("L", 4, noon)], "league string, game_id long, start_time timestamp_ntz")
    played = spark.createDataFrame([(*g, 4, 2) for g in known], "game_id long, home_team string, away_team string, home_score int, away_score int")
    out = results.with_results(results.opening_and_closing(lines), listed, played, AS_OF).collect()
    assert {(r.league, r.event_id): (r.game_id, r.home_team, r.open_ml_home, r.ml_home, r.home_score) for r in out} == {
        ("L", "first"): (1, "Port Owls", 1.5, 1.7, 4),
        ("L", "second"): (2, "Port Owls", 1.6, 1.6, 4),
        ("L", "two fit"): (None, "Hawks", 1.6, 1.6, None),
        ("L", "none fits"): (None, "wls", 1.6, 1.6, None),
        ("M", "first"): (None, "Owls", 1.6, 1.6, None),
    }


def title(name):
    return "".join(c.upper() if not i or not name[i - 1].isalpha() else c.lower() for i, c in enumerate(name)) if name else name


def test_odds_scores_with_aliases(spark, tables):
    latest = {}
    for g in typed(tables):
        key = (g["game_date"], title(g["home_team"]), title(g["away_team"]))
        if key not in latest or g["ingest_seq"] > latest[key]["ingest_seq"]:
            latest[key] = g
    known, met, on_date = set(), defaultdict(set), defaultdict(set)
    for day, home, away in latest:
        known |= {home, away}
        met[home].add(away), met[away].add(home)
        on_date[day, "home", away].add(home), on_date[day, "away", home].add(away)
    lines = [(r["ingest_seq"], r["game_date"], title(r["home_team"].strip()), title(r["away_team"].strip())) for r in FO.load(tables, "odds_lines")]
    unknown = {}
    for seq, day, home, away in lines:
        if (home in known) != (away in known):
            unknown[seq] = (day, "home", home, away) if away in known else (day, "away", away, home)
    fits, meetings = defaultdict(set), defaultdict(set)
    for day, role, name, opponent in unknown.values():
        meetings[name].add((day, opponent))
        for club in on_date[day, role, opponent]:
            fits[name, club].add((day, opponent))
    aliases = {}
    for (name, club), days in fits.items():
        chances = sum(opponent in met[club] for _, opponent in meetings[name])
        if len(days) >= 3 and 2 * len(days) >= chances:
            aliases[name, club] = (len(days), chances)
    expected = []
    for seq, day, home, away in lines:
        alias = None
        if seq in unknown:
            _, role, name, opponent = unknown[seq]
            clubs = [c for c in on_date[day, role, opponent] if (name, c) in aliases]
            if len(clubs) == 1:
                alias, home, away = (name, clubs[0], away) if role == "home" else (name, home, clubs[0])
        g = latest.get((day, home, away), defaultdict(lambda: None))
        expected.append((seq, day, home, away, alias, g["home_record"], g["home_score"], g["away_record"], g["away_score"]))
    check(odds.odds_scores_with_aliases(spark, tables), expected)
    audit = store.read_current(spark, store.location(spark, tables, "reports", "team_aliases"))
    assert {(r.name, r.club): (r.fits, r.chances) for r in audit.collect()} == aliases


def test_a_name_may_stand_for_clubs_of_two_leagues(spark):
    day = lambda i: DAY + dt.timedelta(days=i)
    played = [(day(i), f"{league} Owls", f"{league} Rays") for i in range(4) for league in "AB"]
    rows = [(day(i), "Owls", f"{league} Rays") for i in range(4) for league in "AB"] + [(day(0), "Odd", "A Rays"), (day(0), "No", "One")]
    frame = lambda data: spark.createDataFrame(data, "game_date date, home_team string, away_team string")
    aliases, solved = results.infer_aliases(frame(rows), frame(played))
    assert sorted(map(tuple, aliases.collect())) == [("Owls", "A Owls", 4, 4), ("Owls", "B Owls", 4, 4)]
    assert {(r.opponent, r.club) for r in solved.collect()} == {("A Rays", "A Owls"), ("B Rays", "B Owls")} and solved.count() == 8


def range_games(spark, tables):
    return [r.asDict() for r in games.ingest_boxscores_range(spark, tables).collect()]


def test_point_in_time_features(spark, tables):
    rows, expected = range_games(spark, tables), []
    for g in rows:
        values = []
        for role in ("away", "home"):
            past = [h for h in rows if h["is_played"] and h["game_date"] < min(g["game_date"], AS_OF) and h[f"{role}_team"] == g[f"{role}_team"]]
            mean = lambda c: sum(h[c] for h in past) / len(past) if past else None
            values += [len(past), mean("yrfi"), mean(f"{role}_1st")]
        label = g["yrfi"] if g["is_played"] and g["game_date"] < AS_OF else None
        expected.append((g["game_id"], g["game_date"], g["away_team"], g["home_team"], *values, label))
    check(games.point_in_time_features(spark, tables), expected)


def test_later_results_never_reach_earlier_features(spark):
    def rows(last):
        data = [(i, DAY + dt.timedelta(days=i // 2), "A", "B", i % 3, 0, int(i % 3 > 0), True) for i in range(9)] + [(9, DAY + dt.timedelta(days=4), "A", "B", *last)]
        df = spark.createDataFrame(data, "game_id long, game_date date, away_team string, home_team string, away_1st int, home_1st int, yrfi int, is_played boolean")
        return {r.game_id: r[:10] for r in form.profiles_before(df, AS_OF).collect()}

    assert rows((7, 7, 1, True)) == rows((0, 0, 0, False))


def test_reconcile_game_table(spark, tables):
    landed, stored = {g["game_id"]: g for g in range_games(spark, tables)}, {}
    for g in typed(tables):
        if g["game_id"] not in stored or g["ingest_seq"] > stored[g["game_id"]]["ingest_seq"]:
            stored[g["game_id"]] = g
    expected, played = [], lambda g: g["away_score"] is not None and g["home_score"] is not None
    for i in landed.keys() | stored.keys():
        s, l = stored.get(i), landed.get(i)
        values = [[g[c] if g else None for c in game_ops.COMPARED] for g in (s, l)]
        status = "missing" if not s else "unlanded" if not l else "late_result" if played(l) > played(s) else "no_final_page" if played(s) > played(l) else "changed" if values[0] != values[1] else None
        shown = l or s
        if status and shown["game_date"] < AS_OF:
            expected.append((i, shown["game_date"], shown["away_team"], shown["home_team"], status, *values[0], *values[1]))
    assert {r[4] for r in expected} >= {"missing", "late_result", "changed"}
    check(games.reconcile_game_table(spark, tables), expected)

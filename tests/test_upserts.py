"""Keyed upserts and refresh streams against brute-force replays of their rules."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

import feed_oracles as FO
import stored_pages
from compare import diff_message, norm_rows
from inningflow.plans import games, models, odds
from inningflow.streaming import odds as stream_odds
from inningflow.streaming import pages as stream_pages

AS_OF = dt.date(2026, 7, 1)
KEY = ("game_date", "away_team", "home_team")


def _num(text):
    if text is None:
        return None
    try:
        f = float(text.strip())
    except ValueError:
        return None
    return int(f) if math.isfinite(f) else None


def typed(tables):
    out = []
    for r in FO.load(tables, "boxscores"):
        a, h = _num(r["away_score"]), _num(r["home_score"])
        out.append(
            dict(
                ingest_seq=r["ingest_seq"], game_id=r["game_id"], game_date=r["game_date"],
                away_team=r["away_team"].strip(), home_team=r["home_team"].strip(),
                away_record=r["away_record"], home_record=r["home_record"], away_score=a, home_score=h,
                away_1st=_num(r["away_1st"]) or 0, home_1st=_num(r["home_1st"]) or 0,
                yrfi=r["yrfi"] if r["yrfi"] is not None else 0, stored_yrfi=r["yrfi"],
            )
        )
    return out


def latest_pages(tables, day_filter=None):
    best, boxscores = {}, stored_pages.boxscores(tables)
    for p in FO.load(tables, "boxscore_pages"):
        if day_filter and p["requested_date"] != day_filter:
            continue
        r = boxscores.get(p["page_id"])
        if r is None:
            continue
        k = (p["fetched_at"], p["page_id"])
        if p["game_id"] not in best or k > best[p["game_id"]][0]:
            best[p["game_id"]] = (k, dict(r, requested_date=p["requested_date"], fetched_at=p["fetched_at"]))
    return {g: v[1] for g, v in best.items()}


def upsert(existing, batch):
    keys = {tuple(b[k] for k in KEY) for b in batch}
    kept = [e for e in existing if tuple(e[k] for k in KEY) not in keys]
    rows = kept + batch
    for r in rows:
        r["yrfi"] = 1 if r["away_1st"] + r["home_1st"] > 0 else 0
        r["is_played"] = r["away_score"] is not None and r["home_score"] is not None
    return kept, rows


COLS = ["game_id", "game_date", "away_team", "home_team", "away_score", "home_score", "away_1st", "home_1st", "yrfi", "is_played"]


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_ingest_boxscores(spark, tables):
    start, end = AS_OF - dt.timedelta(days=1), AS_OF + dt.timedelta(days=1)
    listed = {}
    for gid, d in FO.scoreboard_ids(FO.load(tables, "scoreboard_payloads")):
        if start <= d <= end:
            listed[gid] = max(d, listed.get(gid, d))
    pages = latest_pages(tables)
    batch = []
    for gid, d in listed.items():
        if gid in pages:
            p = pages[gid]
            batch.append(dict(game_id=gid, game_date=d, **{k: p[k] for k in ["away_team", "home_team", "away_record", "home_record", "away_score", "home_score", "away_1st", "home_1st"]}))
    kept, rows = upsert(typed(tables), batch)
    out = games.ingest_boxscores(spark, tables)
    cols = COLS + ["away_record", "home_record"]
    got = norm_rows([tuple(r) for r in out.select(*cols).collect()])
    exp = norm_rows([tuple(r[c] for c in cols) for r in rows])
    assert got == exp, diff_message(got, exp)
    seqs = [r.ingest_seq for r in out.select("ingest_seq").collect()]
    assert len(seqs) == len(set(seqs))
    kept_seqs = {r["ingest_seq"] for r in kept}
    assert kept_seqs <= set(seqs)
    assert all(s > max(kept_seqs) for s in set(seqs) - kept_seqs)
    again = games.ingest_boxscores(spark, tables)
    assert norm_rows([tuple(r) for r in again.collect()]) == norm_rows([tuple(r) for r in out.collect()])


def test_refresh_boxscores_stream(spark, tables):
    pages = latest_pages(tables)
    batch = [
        dict(game_id=gid, game_date=p["requested_date"], **{k: p[k] for k in ["away_team", "home_team", "away_record", "home_record", "away_score", "home_score", "away_1st", "home_1st"]})
        for gid, p in pages.items()
    ]
    _, rows = upsert(typed(tables), batch)
    exp = norm_rows([tuple(r[c] for c in COLS) for r in rows])
    out = stream_pages.refresh_boxscores_stream(spark, tables)
    got = norm_rows([tuple(r) for r in out.select(*COLS).collect()])
    assert got == exp, diff_message(got, exp)
    # A restart finds nothing new and leaves the table as it is.
    again = stream_pages.refresh_boxscores_stream(spark, tables)
    assert norm_rows([tuple(r) for r in again.select(*COLS).collect()]) == got


def test_live_scoreboard_stream(spark, tables):
    pages = latest_pages(tables, AS_OF)
    exp = [
        (g, p["fetched_at"], p["away_team"], p["home_team"], p["away_score"], p["home_score"], p["away_1st"], p["home_1st"], p["away_1st"] + p["home_1st"] > 0)
        for g, p in pages.items()
    ]
    out = stream_pages.live_scoreboard_stream(spark, tables)
    cols = ["game_id", "fetched_at", "away_team", "home_team", "away_score", "home_score", "away_1st", "home_1st", "run_in_first"]
    got = norm_rows([tuple(r) for r in out.select(*cols).collect()])
    assert got == norm_rows(exp), diff_message(got, norm_rows(exp))


def test_prop_quotes_stream_equals_batch(spark, tables):
    batch = odds.extract_prop_quotes(spark, tables)
    cols = batch.columns
    first = norm_rows([tuple(r) for r in stream_pages.prop_quotes_stream(spark, tables).select(*cols).collect()])
    assert first == norm_rows([tuple(r) for r in batch.collect()])
    second = norm_rows([tuple(r) for r in stream_pages.prop_quotes_stream(spark, tables).select(*cols).collect()])
    assert second == first


ODDS_COLS = ["game_date", "home_team", "away_team", "bookmaker_used", "ml_away", "ml_home", "spread_away",
             "spread_away_odds", "spread_home", "spread_home_odds", "total", "over_odds", "under_odds"]


def _existing_odds(tables):
    return sorted(FO.load(tables, "odds_lines"), key=lambda r: r["ingest_seq"])


def _line_dict(line):
    return dict(zip(["payload_id", "event_pos", *ODDS_COLS], line))


def test_ingest_odds(spark, tables):
    payloads = FO.load(tables, "odds_payloads")
    existing = _existing_odds(tables)
    stored = {r["game_date"] for r in existing}
    start, end = dt.date(2026, 3, 26), dt.date(2026, 7, 2)
    missing = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)} - stored
    chosen = {r[2]: r for r in FO.snapshot(payloads, AS_OF) if r[1] in missing}
    by_id = {p["payload_id"]: p for p in payloads}
    lines = [_line_dict(l) for l in FO.book_lines([by_id[i] for i in chosen], FO.load(tables, "bookmakers"))]
    lines.sort(key=lambda l: (by_id[l["payload_id"]]["requested_date"], by_id[l["payload_id"]]["league"], l["event_pos"]))
    last = {}
    for r in existing + lines:
        last[(r["game_date"], r["home_team"], r["away_team"])] = r
    exp = norm_rows([tuple(r[c] for c in ODDS_COLS) for r in last.values()])
    out = odds.ingest_odds(spark, tables)
    got = norm_rows([tuple(r) for r in out.select(*ODDS_COLS).collect()])
    assert got == exp, diff_message(got, exp)
    seqs = [r.ingest_seq for r in out.select("ingest_seq").collect()]
    assert len(seqs) == len(set(seqs))


def test_refresh_odds_stream(spark, tables):
    payloads = FO.load(tables, "odds_payloads")
    by_id = {p["payload_id"]: p for p in payloads}
    lines = [_line_dict(l) for l in FO.book_lines(payloads, FO.load(tables, "bookmakers"))]

    def when(l):
        p = by_id[l["payload_id"]]
        return (p["snapshot_at"] or p["fetched_at"], l["payload_id"], l["event_pos"])

    last = {}
    for r in _existing_odds(tables) + sorted(lines, key=when):
        last[(r["game_date"], r["home_team"], r["away_team"])] = r
    exp = norm_rows([tuple(r[c] for c in ODDS_COLS) for r in last.values()])
    out = stream_odds.refresh_odds_stream(spark, tables)
    got = norm_rows([tuple(r) for r in out.select(*ODDS_COLS).collect()])
    assert got == exp, diff_message(got, exp)


def _features(tables):
    rows = typed(tables)
    prof = {}
    for r in rows:
        for role in ("away", "home"):
            p = prof.setdefault((r[f"{role}_team"], role), [0, 0, 0])
            p[0] += r["yrfi"]
            p[1] += r[f"{role}_1st"]
            p[2] += 1
    latest = {}
    for pid, ei, fetched_at, gdate, away, home, total in FO.event_totals(FO.load(tables, "odds_payloads"), "first"):
        if gdate != AS_OF:
            continue
        k = (gdate, away, home)
        if k not in latest or (fetched_at, pid, ei) > latest[k][0]:
            latest[k] = ((fetched_at, pid, ei), total)
    keys = {(r["game_date"], r["away_team"], r["home_team"]) for r in rows} | set(latest)
    out = []
    for d, a, h in keys:
        pa, ph = prof.get((a, "away")), prof.get((h, "home"))
        total = latest[(d, a, h)][1] if (d, a, h) in latest else None
        out.append((d, a, h, pa and pa[0] / pa[2], pa and pa[1] / pa[2], ph and ph[0] / ph[2], ph and ph[1] / ph[2], total))
    return out, bool(latest)


def test_build_pregame_features_and_audit(spark, tables):
    rows, has_market = _features(tables)
    exp = [r for r in rows if r[3] is not None and r[5] is not None]
    cols = ["game_date", "away_team", "home_team", "away_yrfi_rate", "away_avg_1st", "home_yrfi_rate", "home_avg_1st", "total"]
    got = norm_rows([tuple(r) for r in models.build_pregame_features(spark, tables).select(*cols).collect()])
    assert got == norm_rows(exp), diff_message(got, norm_rows(exp))
    audit = [r[:3] for r in rows if r[0] == AS_OF and r[7] is None] if has_market else []
    got = norm_rows([tuple(r) for r in models.missing_totals_audit(spark, tables).collect()])
    assert got == norm_rows(audit), diff_message(got, norm_rows(audit))


def test_odds_with_scores_keeps_every_line_once(spark, sf001):
    out = odds.odds_with_scores(spark, sf001)
    seqs = Counter(r.ingest_seq for r in out.select("ingest_seq").collect())
    assert len(seqs) == len(FO.load(sf001, "odds_lines")) and max(seqs.values()) == 1


def test_streams_read_folder_tables(spark, sf001, tmp_path):
    # The same landed prop pages stored as a folder of two files, the usual landing layout.
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    folder = tmp_path / "tables"
    (folder / "prop_pages.parquet").mkdir(parents=True)
    table = pq.read_table(f"{sf001}/prop_pages.parquet")
    even = pc.equal(pc.bit_wise_and(table["page_id"], 1), 0)
    pq.write_table(table.filter(even), folder / "prop_pages.parquet" / "part-0.parquet")
    pq.write_table(table.filter(pc.invert(even)), folder / "prop_pages.parquet" / "part-1.parquet")
    got = stream_pages.prop_quotes_stream(spark, str(folder))
    exp = odds.extract_prop_quotes(spark, sf001)
    assert norm_rows([tuple(r) for r in got.select(*exp.columns).collect()]) == norm_rows([tuple(r) for r in exp.collect()])


def _split_copy(src: str, dst, split: dict[str, int]) -> str:
    """Copy the tables into `dst`; each table named in `split` becomes a folder of that many
    files (rows dealt by their first column modulo the count)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    dst.mkdir(parents=True, exist_ok=True)
    for name in ["boxscore_pages", "boxscores", "odds_payloads", "odds_lines", "bookmakers", "prop_pages", "scoreboard_payloads", "yrfi_picks"]:
        table = pq.read_table(f"{src}/{name}.parquet")
        if name not in split:
            pq.write_table(table, dst / f"{name}.parquet")
            continue
        (dst / f"{name}.parquet").mkdir()
        key = table.column(0).to_numpy()
        for i in range(split[name]):
            pq.write_table(table.filter(pa.array(key % split[name] == i)), dst / f"{name}.parquet" / f"part-{i}.parquet")
    return str(dst)


def test_refresh_streams_over_several_batches(spark, sf001, tmp_path):
    # The same landed rows, arriving as three files each read as its own micro-batch.
    tables = _split_copy(sf001, tmp_path / "tables", {"boxscore_pages": 3, "odds_payloads": 3})
    pages = latest_pages(tables)
    batch = [
        dict(game_id=gid, game_date=p["requested_date"], **{k: p[k] for k in ["away_team", "home_team", "away_record", "home_record", "away_score", "home_score", "away_1st", "home_1st"]})
        for gid, p in pages.items()
    ]
    _, rows = upsert(typed(tables), batch)
    got = norm_rows([tuple(r) for r in stream_pages.refresh_boxscores_stream(spark, tables, files_per_batch=1).select(*COLS).collect()])
    assert got == norm_rows([tuple(r[c] for c in COLS) for r in rows])

    live = latest_pages(tables, AS_OF)
    exp = [(g, p["fetched_at"], p["away_1st"], p["home_1st"]) for g, p in live.items()]
    out = stream_pages.live_scoreboard_stream(spark, tables, files_per_batch=1)
    assert norm_rows([tuple(r) for r in out.select("game_id", "fetched_at", "away_1st", "home_1st").collect()]) == norm_rows(exp)

    payloads = FO.load(tables, "odds_payloads")
    by_id = {p["payload_id"]: p for p in payloads}
    lines = [_line_dict(l) for l in FO.book_lines(payloads, FO.load(tables, "bookmakers"))]

    def when(l):
        p = by_id[l["payload_id"]]
        return (p["snapshot_at"] or p["fetched_at"], l["payload_id"], l["event_pos"])

    last = {}
    for r in _existing_odds(tables) + sorted(lines, key=when):
        last[(r["game_date"], r["home_team"], r["away_team"])] = r
    out = stream_odds.refresh_odds_stream(spark, tables, files_per_batch=1)
    got = norm_rows([tuple(r) for r in out.select(*ODDS_COLS).collect()])
    assert got == norm_rows([tuple(r[c] for c in ODDS_COLS) for r in last.values()])


def test_backfill_in_two_ranges_keeps_both(spark, sf001):
    day = dt.timedelta(days=1)
    start, middle, end = AS_OF - 6 * day, AS_OF - 3 * day, AS_OF
    cols = ["game_id", "away_1st", "home_1st", "away_score", "home_score"]
    read = lambda df: {tuple(r) for r in df.select(*cols).collect()}
    first = read(games.ingest_boxscores_range(spark, sf001, start, middle))
    both = read(games.ingest_boxscores_range(spark, sf001, middle + day, end, go_on=True))
    again = games.ingest_boxscores_range(spark, sf001, start, end)
    assert first and {r[0] for r in first} <= {r[0] for r in both} == {r[0] for r in read(again)}
    assert again.select("ingest_seq").distinct().count() == again.count()


def test_a_batch_rewrites_only_its_months(spark, sf001, tmp_path):
    # Pages of one game land day by day: its date moves to the next month, over a stored game there.
    import pyarrow as pa
    import pyarrow.parquet as pq

    tables = _split_copy(sf001, tmp_path / "tables", {"boxscore_pages": 1})
    landing = tmp_path / "tables" / "boxscore_pages.parquet"
    source = pq.read_table(landing / "part-0.parquet")
    game = next(g for g, p in latest_pages(tables).items() if p["requested_date"] == dt.date(2026, 5, 20))
    own = max((r for r in source.to_pylist() if r["game_id"] == game), key=lambda r: (r["fetched_at"], r["page_id"]))

    def land(day, n):
        row = own | {"page_id": 10**9 + n, "requested_date": day, "fetched_at": dt.datetime(2026, 9, n)}
        pq.write_table(pa.Table.from_pylist([row], source.schema), landing / f"late-{n}.parquet")

    def refresh():
        rows = stream_pages.refresh_boxscores_stream(spark, tables).collect()
        table = stream_pages.MonthlyTable(spark, os.path.join(stream_pages.stream_root(spark, tables, "refreshed_games"), "games"), None)
        return rows, table.state["months"]

    before, folders = refresh()
    for n, day in enumerate([dt.date(2026, 6, 3), dt.date(2026, 5, 20)], 1):
        land(day, n)
        rows, now = refresh()
        assert max((r.ingest_seq, r.game_date) for r in rows if r.game_id == game)[1] == day
        assert {m for m in now if now[m] != folders.get(m)} == {"2026-05", "2026-06"}
        folders = now
    assert norm_rows([tuple(r) for r in rows]) == norm_rows([tuple(r) for r in before])

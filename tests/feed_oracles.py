"""Brute-force readers of landed odds and scoreboard responses, in plain Python.

Each function follows the documented rules one payload and one event at a time and is the
independent answer the Spark jobs are compared with.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

NY = ZoneInfo("America/New_York")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def ny_date(ts: dt.datetime) -> dt.date:
    return ts.replace(tzinfo=dt.timezone.utc).astimezone(NY).date()


def iso_utc(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def events_of(body: str):
    """The event list of a response body, or None when the body is not valid JSON."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        data = doc.get("data")
        return data if isinstance(data, list) else []
    return []


def _f(v):
    return None if v is None else float(v)


def flatten(payloads: list[dict]) -> list[tuple]:
    out = []
    for p in payloads:
        events = events_of(p["body"])
        if events is None:
            continue
        for ei, e in enumerate(events):
            head = (p["payload_id"], ei, e.get("id"), e.get("home_team"), e.get("away_team"), iso_utc(e.get("commence_time")))
            books = e.get("bookmakers") or []
            if not books:
                out.append(head + (None,) * 9)
                continue
            for bi, b in enumerate(books):
                markets = b.get("markets") or []
                if not markets:
                    out.append(head + (bi, b.get("key"), b.get("title")) + (None,) * 6)
                    continue
                for mi, m in enumerate(markets):
                    outcomes = m.get("outcomes") or []
                    if not outcomes:
                        out.append(head + (bi, b.get("key"), b.get("title"), mi, m.get("key")) + (None,) * 4)
                        continue
                    for oi, o in enumerate(outcomes):
                        out.append(
                            head
                            + (bi, b.get("key"), b.get("title"), mi, m.get("key"), oi, o.get("name"), _f(o.get("price")), _f(o.get("point")))
                        )
    return out


def scoreboard_ids(payloads: list[dict]) -> set[tuple]:
    out = set()
    for p in payloads:
        try:
            doc = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("events"), list):
            continue
        for e in doc["events"]:
            gid = e.get("id") if isinstance(e, dict) else None
            if gid is not None and re.fullmatch(r"[0-9]+", str(gid)):
                out.add((int(gid), p["requested_date"]))
    return out


def book_lines(payloads: list[dict], bookmakers: list[dict]) -> list[tuple]:
    prio = {b["book_key"]: b["priority"] for b in bookmakers if b["priority"] is not None}
    out = []
    for p in payloads:
        if p["odds_format"] != "decimal":
            continue
        events = events_of(p["body"])
        if events is None:
            continue
        for ei, e in enumerate(events):
            books = e.get("bookmakers") or []
            ranked = [(prio[b.get("key")], bi) for bi, b in enumerate(books) if b.get("key") in prio]
            if not ranked:
                continue
            _, bi = min(ranked)
            book = books[bi]
            home, away = e.get("home_team"), e.get("away_team")
            vals = dict.fromkeys(
                ["ml_away", "ml_home", "spread_away", "spread_away_odds", "spread_home", "spread_home_odds", "total", "over_odds", "under_odds"]
            )
            for m in book.get("markets") or []:
                for o in m.get("outcomes") or []:
                    name, key = o.get("name"), m.get("key")
                    if key == "h2h" and name == home:
                        vals["ml_home"] = _f(o.get("price"))
                    if key == "h2h" and name == away:
                        vals["ml_away"] = _f(o.get("price"))
                    if key == "spreads" and name == home:
                        vals["spread_home"], vals["spread_home_odds"] = _f(o.get("point")), _f(o.get("price"))
                    if key == "spreads" and name == away:
                        vals["spread_away"], vals["spread_away_odds"] = _f(o.get("point")), _f(o.get("price"))
                    if key == "totals" and name is not None and "Over" in name:
                        vals["total"], vals["over_odds"] = _f(o.get("point")), _f(o.get("price"))
                    if key == "totals" and name is not None and "Under" in name:
                        vals["under_odds"] = _f(o.get("price"))
            start = iso_utc(e.get("commence_time"))
            out.append(
                (p["payload_id"], ei, start.date() if start else None, home, away, book.get("title"), *vals.values())
            )
    return out


def snapshot(payloads: list[dict], as_of: dt.date, cutoff=dt.time(16, 0)) -> list[tuple]:
    best = {}
    for p in payloads:
        if p["odds_format"] != "decimal" or events_of(p["body"]) is None:
            continue
        s = p["snapshot_at"] or p["fetched_at"]
        d = p["requested_date"]
        if d <= as_of and s > dt.datetime.combine(d, cutoff):
            continue
        key = (p["league"], d)
        cand = (s, p["fetched_at"], p["payload_id"], p["kind"])
        if key not in best or cand[:3] > best[key][:3]:
            best[key] = cand
    return [(k[0], k[1], v[2], v[0], v[3]) for k, v in best.items()]


def _first_totals_point(book):
    for m in book.get("markets") or []:
        if m.get("key") == "totals":
            outs = m.get("outcomes") or []
            return (True, _f(outs[0].get("point")) if outs else None)
    return (False, None)


def event_totals(payloads: list[dict], pick: str) -> list[tuple]:
    out = []
    for p in payloads:
        if p["kind"] != "live" or p["odds_format"] != "decimal":
            continue
        events = events_of(p["body"])
        if events is None:
            continue
        for ei, e in enumerate(events):
            books = e.get("bookmakers") or []
            total = None
            if pick == "first":
                for b in books:
                    has, pt = _first_totals_point(b)
                    if has and pt is not None and pt != 0:
                        total = pt
                        break
                out.append((p["payload_id"], ei, p["fetched_at"], ny_date(p["fetched_at"]), e.get("away_team"), e.get("home_team"), total))
            else:
                for b in books:
                    has, pt = _first_totals_point(b)
                    if has:
                        total = pt
                out.append(
                    (p["payload_id"], ei, p["fetched_at"], ny_date(p["fetched_at"]), e.get("away_team"), e.get("home_team"), iso_utc(e.get("commence_time")), total)
                )
    return out


def props(payloads: list[dict]) -> list[tuple]:
    out = []
    for p in payloads:
        if p["odds_format"] != "american":
            continue
        events = events_of(p["body"])
        if events is None:
            continue
        for ei, e in enumerate(events):
            yes = no = None
            for b in e.get("bookmakers") or []:
                for m in b.get("markets") or []:
                    if m.get("key") != "yes_run_in_1st_inning":
                        continue
                    for o in m.get("outcomes") or []:
                        if o.get("name") == "Yes":
                            yes = o.get("price")
                        if o.get("name") == "No":
                            no = o.get("price")
            if yes is None or no is None:
                continue
            start = iso_utc(e.get("commence_time"))
            out.append(
                (p["payload_id"], ei, p["fetched_at"], ny_date(p["fetched_at"]), start, start.date() if start else None,
                 e.get("away_team"), e.get("home_team"), int(yes), int(no))
            )
    return out


def implied(o: int) -> float:
    return 100 / (o + 100) if o > 0 else abs(o) / (abs(o) + 100)


def value_bets(picks: list[dict], prop_rows: list[tuple], day=None) -> list[tuple]:
    latest = {}
    for r in prop_rows:
        pid, ei, fetched_at, fdate, start, gdate, away, home, yes, no = r
        if fdate != gdate or (day is not None and gdate != day):
            continue
        key = (gdate, away, home)
        if key not in latest or (fetched_at, pid, ei) > latest[key][0]:
            latest[key] = ((fetched_at, pid, ei), yes)
    distinct = {(p["game_date"], p["away_team"], p["home_team"], p["yrfi_prob"]) for p in picks}
    out = []
    for gdate, away, home, prob in distinct:
        if (gdate, away, home) not in latest:
            continue
        o = latest[(gdate, away, home)][1]
        b = o / 100 if o > 0 else (100 / abs(o) if o < 0 else None)
        ev = None if (b is None or prob is None) else prob * b - (1 - prob)
        out.append((gdate, away, home, prob, o, implied(o), ev))
    return out

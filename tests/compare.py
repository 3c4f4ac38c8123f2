"""Comparing a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "inningflow", "plans", "sql")
TABLES = ["boxscore_pages", "scoreboard_payloads", "odds_payloads", "prop_pages", "boxscores", "odds_lines", "yrfi_picks", "bookmakers"]


def norm_value(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm_value(v, digits) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def diff_message(got: Counter, exp: Counter, limit: int = 5) -> str:
    extra = list((got - exp).elements())[:limit]
    missing = list((exp - got).elements())[:limit]
    return f"got {sum(got.values())} rows, expected {sum(exp.values())}; unexpected {extra}; missing {missing}"


def oracle_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def oracle_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()

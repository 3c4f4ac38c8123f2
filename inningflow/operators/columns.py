"""Column-shape helpers used where inputs come from different writers."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_present(df: DataFrame, required: list[str], optional: list[str] = ()) -> DataFrame:
    """The required columns plus whichever optional ones exist, each once, in that order."""
    present = set(df.columns)
    seen, cols = set(), []
    for c in [*required, *[o for o in optional if o in present]]:
        if c not in seen:
            seen.add(c)
            cols.append(c)
    return df.select(*cols)


def snake_case(name: str) -> str:
    """'Away 1st' -> 'away_1st', 'Start Time (ET)' -> 'start_time_et'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def canonical_columns(df: DataFrame, mapping: dict[str, str] | None = None, drop: list[str] = ()) -> DataFrame:
    """Header clean-up: surrounding white space stripped, names renamed by `mapping` (else
    snake-cased), helper columns in `drop` removed."""
    mapping = mapping or {}
    renamed = {c: mapping.get(c.strip(), snake_case(c)) for c in df.columns}
    out = df.withColumnsRenamed({k: v for k, v in renamed.items() if k != v})
    return out.drop(*[renamed.get(d, d) for d in drop])


def ensure_features(df: DataFrame, names: list[str], strict: bool = False) -> DataFrame:
    """Adds each absent feature column as 0.0 (nulls in present columns stay); with `strict`
    an absent feature is an error instead."""
    missing = [n for n in names if n not in df.columns]
    if missing and strict:
        raise ValueError(f"missing feature columns: {missing}")
    return df.withColumns({n: F.lit(0.0) for n in missing}) if missing else df


def append_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by name; a column only one side has is null on the other side's rows."""
    return a.unionByName(b, allowMissingColumns=True)


def matchup_key(date: Column | str, home: Column | str, away: Column | str) -> Column:
    """'yyyy-MM-dd|home|away' text key; null when any part is null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (date, home, away)]
    return F.concat(F.date_format(cols[0], "yyyy-MM-dd"), F.lit("|"), cols[1], F.lit("|"), cols[2])


def split_key(key: Column | str) -> list[Column]:
    """The date, home and away parts of a matchup key."""
    k = F.col(key) if isinstance(key, str) else key
    return [
        F.to_date(F.split_part(k, F.lit("|"), F.lit(1))).alias("game_date"),
        F.split_part(k, F.lit("|"), F.lit(2)).alias("home_team"),
        F.split_part(k, F.lit("|"), F.lit(3)).alias("away_team"),
    ]


def preview(df: DataFrame, day: dt.date, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first `n` rows of one date, in a stable order (the preview is the feature here)."""
    order = order or [c for c in ("game_date", "home_team", "away_team") if c in df.columns]
    return df.filter(F.col("game_date") == F.lit(day)).orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)

"""Fixed schemas of the landed and stored tables. Reads bind columns by name."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _DT, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOXSCORE_PAGES = _schema(
    ("page_id", _L), ("game_id", _L), ("requested_date", _DT), ("fetched_at", _TS), ("url", _S), ("html", _S)
)
SCOREBOARD_PAYLOADS = _schema(
    ("payload_id", _L), ("league", _S), ("requested_date", _DT), ("fetched_at", _TS), ("body", _S)
)
ODDS_PAYLOADS = _schema(
    ("payload_id", _L),
    ("league", _S),
    ("requested_date", _DT),
    ("snapshot_at", _TS),
    ("fetched_at", _TS),
    ("kind", _S),
    ("odds_format", _S),
    ("markets", _S),
    ("body", _S),
)
PROP_PAGES = _schema(("page_id", _L), ("fetched_at", _TS), ("url", _S), ("html", _S))
BOXSCORES = _schema(
    ("ingest_seq", _L),
    ("game_id", _L),
    ("game_date", _DT),
    ("away_team", _S),
    ("away_record", _S),
    ("away_score", _S),
    ("home_team", _S),
    ("home_record", _S),
    ("home_score", _S),
    ("away_1st", _S),
    ("home_1st", _S),
    ("yrfi", _I),
)
ODDS_LINE_VALUES = [
    "ml_away",
    "ml_home",
    "spread_away",
    "spread_away_odds",
    "spread_home",
    "spread_home_odds",
    "total",
    "over_odds",
    "under_odds",
]
ODDS_LINES = _schema(
    ("ingest_seq", _L),
    ("game_date", _DT),
    ("home_team", _S),
    ("away_team", _S),
    ("bookmaker_used", _S),
    *[(c, _D) for c in ODDS_LINE_VALUES],
)
YRFI_PICKS = _schema(("game_date", _DT), ("away_team", _S), ("home_team", _S), ("total", _D), ("yrfi_prob", _D))
BOOKMAKERS = _schema(("book_key", _S), ("title", _S), ("priority", _I), ("region", _S))

TABLES: dict[str, T.StructType] = {
    "boxscore_pages": BOXSCORE_PAGES,
    "scoreboard_payloads": SCOREBOARD_PAYLOADS,
    "odds_payloads": ODDS_PAYLOADS,
    "prop_pages": PROP_PAGES,
    "boxscores": BOXSCORES,
    "odds_lines": ODDS_LINES,
    "yrfi_picks": YRFI_PICKS,
    "bookmakers": BOOKMAKERS,
}

# Odds API response body: an array of events, or {"timestamp":..., "data": [events]}.
# ODDS_BODY reads prices and points as DOUBLE; ODDS_BODY_TEXT reads them as text, for the
# rare well-formed body where a value of another type would otherwise flag the whole body.


def _odds_body(number: T.DataType) -> T.StructType:
    outcome = _schema(("name", _S), ("price", number), ("point", number))
    market = _schema(("key", _S), ("last_update", _S), ("outcomes", T.ArrayType(outcome)))
    book = _schema(("key", _S), ("title", _S), ("last_update", _S), ("markets", T.ArrayType(market)))
    event = _schema(
        ("id", _S),
        ("sport_key", _S),
        ("commence_time", _S),
        ("home_team", _S),
        ("away_team", _S),
        ("bookmakers", T.ArrayType(book)),
    )
    return _schema(("timestamp", _S), ("data", T.ArrayType(event)), (CORRUPT, _S))


CORRUPT = "_corrupt_record"
ODDS_BODY = _odds_body(_D)
ODDS_BODY_TEXT = _odds_body(_S)

# Scoreboard body: only the events' ids and start times are read.
SCOREBOARD_BODY = _schema(("events", T.ArrayType(_schema(("id", _S), ("date", _S)))), (CORRUPT, _S))

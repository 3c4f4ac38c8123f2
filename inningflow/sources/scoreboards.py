"""Landed scoreboard JSON: which games each league-date listing announces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningflow.functions.dates import iso_to_utc
from inningflow.sources.schemas import CORRUPT, SCOREBOARD_BODY


def parse_scoreboards(payloads: DataFrame) -> DataFrame:
    """Adds `parsed` (the typed body) and `is_valid` (the body is complete JSON)."""
    parsed = F.from_json("body", SCOREBOARD_BODY, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return payloads.withColumn("parsed", parsed).withColumn(
        "is_valid", F.col("parsed").isNotNull() & F.col(f"parsed.{CORRUPT}").isNull()
    )


def scoreboard_game_ids(payloads: DataFrame) -> DataFrame:
    """One row per distinct (game_id, requested_date) announced by any payload.

    Invalid or truncated bodies and bodies without an `events` array give nothing; event
    ids that are not all digits are skipped. Map-side work per payload, then one
    de-duplicating shuffle on the output key.
    """
    return _listed_events(payloads, "requested_date").select("game_id", "requested_date").dropDuplicates()


def listings(payloads: DataFrame) -> DataFrame:
    """One row per (game_id, requested_date), with `landed`, the UTC day its first payload arrived."""
    events = _listed_events(payloads, "requested_date", "fetched_at")
    return events.groupBy("game_id", "requested_date").agg(F.min(F.to_date("fetched_at")).alias("landed"))


def scoreboard_starts(payloads: DataFrame) -> DataFrame:
    """One row per distinct (league, game_id, start_time) announced by any payload."""
    events = _listed_events(payloads, "league").select("league", "game_id", iso_to_utc("event.date").alias("start_time"))
    return events.filter(F.col("start_time").isNotNull()).dropDuplicates()


def _listed_events(payloads: DataFrame, *keep: str) -> DataFrame:
    events = (
        parse_scoreboards(payloads.select(*keep, "body"))
        .filter("is_valid")
        .select(*keep, F.explode("parsed.events").alias("event"))
    )
    game_id = F.when(F.col("event.id").rlike(r"^[0-9]+$"), F.col("event.id").try_cast("bigint"))
    return events.select(*keep, game_id.alias("game_id"), "event").filter(F.col("game_id").isNotNull())

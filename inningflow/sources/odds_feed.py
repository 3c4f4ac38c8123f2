"""Landed odds API responses.

A response body is a JSON array of events (live) or an object whose `data` field holds
that array (historical snapshots). Both are read with one fixed nested schema by wrapping
an array body as `{"data": [...]}`. Incomplete JSON lands in a corrupt-record column and
the payload is skipped, never failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningflow.functions.dates import iso_to_utc
from inningflow.sources.schemas import CORRUPT, ODDS_BODY, ODDS_BODY_TEXT


def parsed_body(body: Column | str = "body") -> Column:
    """The typed body of an odds response, with `_corrupt_record` set when it does not parse.

    Bodies are read with DOUBLE prices and points. Only a body that comes back flagged is read
    again with text prices, cast value by value: a well-formed body with one odd value keeps
    its rows (that value is null), while malformed JSON stays flagged.
    """
    b = F.col(body) if isinstance(body, str) else body
    wrapped = F.when(F.ltrim(b, F.lit(" \t\r\n")).startswith("["), F.concat(F.lit('{"data":'), b, F.lit("}"))).otherwise(b)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    fast = F.from_json(wrapped, ODDS_BODY, options)
    slow = F.from_json(wrapped, ODDS_BODY_TEXT, options).try_cast(ODDS_BODY)
    return F.when(fast.isNotNull() & fast[CORRUPT].isNull(), fast).otherwise(slow)


def with_events(payloads: DataFrame) -> DataFrame:
    """Adds `events` (array of event structs) and `is_valid` to each payload row.

    Payloads parsed before (they already carry both columns) are returned as they are, so a
    job can parse once, stage the result and run several steps over it.
    """
    if "events" in payloads.columns and "is_valid" in payloads.columns:
        return payloads
    p = payloads.withColumn("_parsed", parsed_body("body"))
    valid = F.col("_parsed").isNotNull() & F.col(f"_parsed.{CORRUPT}").isNull()
    return p.withColumn("is_valid", valid).withColumn("events", F.when(valid, F.col("_parsed.data"))).drop("_parsed")


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is not complete JSON, with a reason, for the reject log."""
    return (
        with_events(payloads)
        .filter(~F.col("is_valid"))
        .select("payload_id", "league", "requested_date", "fetched_at", F.lit("body is not valid JSON").alias("reject_reason"))
    )


def event_rows(payloads: DataFrame) -> DataFrame:
    """One row per event of every valid payload: payload columns, `event_pos` (from 0) and `event`."""
    keep = [c for c in payloads.columns if c not in ("body", "events", "is_valid")]
    return (
        with_events(payloads)
        .filter("is_valid")
        .select(*keep, F.posexplode("events").alias("event_pos", "event"))
    )


def event_quotes(event: Column) -> Column:
    """Every outcome of an event, in JSON order, as an array of structs with their positions.

    Keeps the per-event logic (book choice, later-entry-wins pivots) on one row, so no
    shuffle is needed to regroup outcomes with their event.
    """
    return F.flatten(
        F.transform(
            F.coalesce(event["bookmakers"], F.array()),
            lambda b, bi: F.flatten(
                F.transform(
                    F.coalesce(b["markets"], F.array()),
                    lambda m, mi: F.transform(
                        F.coalesce(m["outcomes"], F.array()),
                        lambda o, oi: F.struct(
                            bi.alias("book_pos"),
                            b["key"].alias("book_key"),
                            b["title"].alias("book_title"),
                            mi.alias("market_pos"),
                            m["key"].alias("market_key"),
                            oi.alias("outcome_pos"),
                            o["name"].alias("outcome_name"),
                            o["price"].alias("price"),
                            o["point"].alias("point"),
                        ),
                    ),
                )
            ),
        )
    )


def flatten_odds_quotes(payloads: DataFrame) -> DataFrame:
    """One row per event, book, market and outcome, positions counted from 0 in JSON order.

    An event without books, a book without markets and a market without outcomes each still
    give one row, with nulls below that level. Pure map-side work: no shuffle.
    """
    events = event_rows(payloads.select("payload_id", "body"))
    books = events.select(
        "payload_id",
        "event_pos",
        F.col("event.id").alias("event_id"),
        F.col("event.home_team").alias("home_team"),
        F.col("event.away_team").alias("away_team"),
        iso_to_utc(F.col("event.commence_time")).alias("commence_time"),
        F.posexplode_outer("event.bookmakers").alias("book_pos", "book"),
    )
    markets = books.select(
        "*",
        F.col("book.key").alias("book_key"),
        F.col("book.title").alias("book_title"),
        F.posexplode_outer("book.markets").alias("market_pos", "market"),
    ).drop("book")
    outcomes = markets.select(
        "*",
        F.col("market.key").alias("market_key"),
        F.posexplode_outer("market.outcomes").alias("outcome_pos", "outcome"),
    ).drop("market")
    return outcomes.select(
        "payload_id",
        "event_pos",
        "event_id",
        "home_team",
        "away_team",
        "commence_time",
        "book_pos",
        "book_key",
        "book_title",
        "market_pos",
        "market_key",
        "outcome_pos",
        F.col("outcome.name").alias("outcome_name"),
        F.col("outcome.price").alias("price"),
        F.col("outcome.point").alias("point"),
    )

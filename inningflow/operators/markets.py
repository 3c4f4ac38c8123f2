"""Market jobs over landed odds responses and prop quotes.

Per-event logic (which book, which outcome wins) runs on the event's own row with array
functions over its quotes, so exploded outcome rows are never shuffled to be regrouped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningflow.functions.dates import at_utc_time, iso_to_utc, local_date, utc_date
from inningflow.functions.odds import expected_value, implied_probability
from inningflow.functions.odds import probability_tier, complement
from inningflow.operators.odds_lines import last_per_key
from inningflow.sources.odds_feed import event_quotes, event_rows, with_events

MATCHUP = ["game_date", "away_team", "home_team"]
TOTALS, PROP_MARKET = "totals", "yes_run_in_1st_inning"


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def priority_map(bookmakers: DataFrame) -> DataFrame:
    """One row holding a book_key -> priority map of the books that have a priority."""
    return bookmakers.filter(F.col("priority").isNotNull()).agg(
        F.map_from_entries(F.collect_list(F.struct("book_key", "priority"))).alias("prio")
    )


def pick_book_lines(payloads: DataFrame, bookmakers: DataFrame) -> DataFrame:
    """One wide line per event of decimal responses, from the most preferred listed book.

    The book is the one with the lowest non-null priority; a book listed twice counts at its
    first position, and only that entry's quotes are read. Events without such a book give no
    row. Later (market_pos, outcome_pos) entries win when an outcome repeats. The priority
    map is one row (an aggregate without grouping), so broadcasting it is always safe.
    """
    needed = ["payload_id", "requested_date", "league", "snapshot_at", "fetched_at", "body", "events", "is_valid"]
    events = event_rows(
        payloads.filter(F.col("odds_format") == "decimal").select(*[c for c in needed if c in payloads.columns])
    )
    ranked = F.transform(
        F.coalesce(F.col("event.bookmakers"), F.array()),
        lambda b, i: F.struct(
            F.try_element_at(F.col("prio"), b["key"]).alias("priority"),
            i.alias("book_pos"),
            b["title"].alias("title"),
        ),
    )
    events = events.crossJoin(F.broadcast(priority_map(bookmakers))).select(
        "payload_id",
        "requested_date",
        "league",
        snapshot_time().alias("snapshot_time"),
        "fetched_at",
        "event_pos",
        F.col("event.id").alias("event_id"),
        F.col("event.home_team").alias("home_team"),
        F.col("event.away_team").alias("away_team"),
        iso_to_utc(F.col("event.commence_time")).alias("commence_time"),
        F.array_min(F.filter(ranked, lambda b: b["priority"].isNotNull())).alias("pick"),
        event_quotes(F.col("event")).alias("quotes"),
    )
    events = events.filter(F.col("pick").isNotNull()).withColumn(
        "q", F.filter("quotes", lambda q: q["book_pos"] == F.col("pick.book_pos"))
    )

    def last_of(cond) -> Column:
        return _last(F.filter("q", cond))

    home, away = F.col("home_team"), F.col("away_team")
    h2h_home = last_of(lambda q: (q["market_key"] == "h2h") & (q["outcome_name"] == home))
    h2h_away = last_of(lambda q: (q["market_key"] == "h2h") & (q["outcome_name"] == away))
    sp_home = last_of(lambda q: (q["market_key"] == "spreads") & (q["outcome_name"] == home))
    sp_away = last_of(lambda q: (q["market_key"] == "spreads") & (q["outcome_name"] == away))
    over = last_of(lambda q: (q["market_key"] == TOTALS) & q["outcome_name"].contains("Over"))
    under = last_of(lambda q: (q["market_key"] == TOTALS) & q["outcome_name"].contains("Under"))
    return events.select(
        "payload_id",
        "requested_date",
        "league",
        "snapshot_time",
        "fetched_at",
        "event_id",
        "commence_time",
        F.col("event_pos").cast("int").alias("event_pos"),
        utc_date("commence_time").alias("game_date"),
        "home_team",
        "away_team",
        F.col("pick.title").alias("bookmaker_used"),
        h2h_away["price"].alias("ml_away"),
        h2h_home["price"].alias("ml_home"),
        sp_away["point"].alias("spread_away"),
        sp_away["price"].alias("spread_away_odds"),
        sp_home["point"].alias("spread_home"),
        sp_home["price"].alias("spread_home_odds"),
        over["point"].alias("total"),
        over["price"].alias("over_odds"),
        under["price"].alias("under_odds"),
    )


def snapshot_time() -> Column:
    """The moment a response describes: its snapshot time, or its fetch time for live odds."""
    return F.coalesce(F.col("snapshot_at"), F.col("fetched_at"))


def odds_snapshot_as_of(payloads: DataFrame, as_of: dt.date, cutoff: str = "16:00") -> DataFrame:
    """Per (league, requested_date D), the decimal response standing for D's market.

    For D up to `as_of` only responses describing the market at or before D at `cutoff` UTC
    count; later dates take any response. The latest snapshot wins, then the latest fetch,
    then the largest payload_id. Responses whose body does not parse are never chosen.
    """
    valid = with_events(payloads.filter(F.col("odds_format") == "decimal")).filter("is_valid")
    cands = valid.select("league", "requested_date", "payload_id", "fetched_at", "kind", snapshot_time().alias("snapshot_time"))
    limit_ok = (F.col("requested_date") > F.lit(as_of)) | (
        F.col("snapshot_time") <= at_utc_time("requested_date", cutoff)
    )
    return (
        cands.filter(limit_ok)
        .groupBy("league", "requested_date")
        .agg(
            F.max(F.struct("snapshot_time", "fetched_at", "payload_id", "kind")).alias("c")
        )
        .select("league", "requested_date", "c.payload_id", "c.snapshot_time", "c.kind")
    )


def _live_decimal_events(payloads: DataFrame) -> DataFrame:
    live = payloads.filter((F.col("kind") == "live") & (F.col("odds_format") == "decimal"))
    return event_rows(live.select("payload_id", "fetched_at", "body")).select(
        "payload_id",
        F.col("event_pos").cast("int").alias("event_pos"),
        "fetched_at",
        local_date("fetched_at").alias("game_date"),
        F.col("event.away_team").alias("away_team"),
        F.col("event.home_team").alias("home_team"),
        iso_to_utc(F.col("event.commence_time")).alias("start_time"),
        F.coalesce(F.col("event.bookmakers"), F.array()).alias("books"),
    )


def _first_totals_point(book: Column) -> Column:
    market = _first(F.filter(F.coalesce(book["markets"], F.array()), lambda m: m["key"] == TOTALS))
    return _first(market["outcomes"])["point"]


def event_totals_first(payloads: DataFrame) -> DataFrame:
    """Market totals from live decimal odds: per event, the first book (in listed order) whose
    first totals market's first outcome has a non-null, non-zero line. Every event gets a row;
    the date is the New York date of the fetch, whatever the start time."""
    ev = _live_decimal_events(payloads)
    points = F.transform("books", _first_totals_point)
    usable = F.filter(points, lambda p: p.isNotNull() & (p != 0))
    return ev.select(
        "payload_id", "event_pos", "fetched_at", "game_date", "away_team", "home_team", _first(usable).alias("total")
    )


def event_totals_last(payloads: DataFrame) -> DataFrame:
    """Slate totals from live decimal odds: per event, the line of the last listed book that has a
    totals market (its first totals market, first outcome), kept as it is, 0 included."""
    ev = _live_decimal_events(payloads)
    with_totals = F.filter(
        "books", lambda b: F.exists(F.coalesce(b["markets"], F.array()), lambda m: m["key"] == TOTALS)
    )
    book = _last(with_totals)
    return ev.select(
        "payload_id",
        "event_pos",
        "fetched_at",
        "game_date",
        "away_team",
        "home_team",
        "start_time",
        F.when(book.isNotNull(), _first_totals_point(book)).alias("total"),
    )


def latest_market_total(totals: DataFrame, day: dt.date | None = None) -> DataFrame:
    """One market total per exact matchup (optionally of one day): the latest fetch, then the
    largest payload_id, then (a doubleheader listed twice in one response) the later event."""
    rows = totals if day is None else totals.filter(F.col("game_date") == F.lit(day))
    return last_per_key(
        rows.select(*MATCHUP, "fetched_at", "payload_id", "event_pos", "total"),
        MATCHUP,
        ["fetched_at", "payload_id", "event_pos"],
    )


def prop_quotes_from_feed(payloads: DataFrame) -> DataFrame:
    """Yes and No prices of the first-inning run market per event of American-odds responses.

    When an outcome repeats, the later (book, market, outcome) entry wins. Events lacking
    either price give no row, so no event ever takes another event's price.
    """
    american = payloads.filter(F.col("odds_format") == "american").select("payload_id", "fetched_at", "body")
    ev = event_rows(american).select(
        "payload_id",
        F.col("event_pos").cast("int").alias("event_pos"),
        "fetched_at",
        F.col("event.away_team").alias("away_team"),
        F.col("event.home_team").alias("home_team"),
        iso_to_utc(F.col("event.commence_time")).alias("commence_time"),
        F.filter(event_quotes(F.col("event")), lambda q: q["market_key"] == PROP_MARKET).alias("q"),
    )
    yes = _last(F.filter("q", lambda q: q["outcome_name"] == "Yes"))["price"]
    no = _last(F.filter("q", lambda q: q["outcome_name"] == "No"))["price"]
    out = ev.select(
        "payload_id",
        "event_pos",
        "fetched_at",
        local_date("fetched_at").alias("fetched_date"),
        "commence_time",
        utc_date("commence_time").alias("game_date"),
        "away_team",
        "home_team",
        yes.try_cast("int").alias("yrfi_odds"),
        no.try_cast("int").alias("nrfi_odds"),
    )
    return out.filter(F.col("yrfi_odds").isNotNull() & F.col("nrfi_odds").isNotNull())


def market_implied_probabilities(props: DataFrame) -> DataFrame:
    yes, no = implied_probability("yrfi_odds"), implied_probability("nrfi_odds")
    return props.select(
        "payload_id",
        "event_pos",
        "game_date",
        "away_team",
        "home_team",
        "yrfi_odds",
        "nrfi_odds",
        yes.alias("yes_prob"),
        no.alias("no_prob"),
        (yes + no - F.lit(1.0)).alias("overround"),
    )


def book_coverage(quotes: DataFrame) -> DataFrame:
    """How often each book quotes each market: events, responses and outcome rows."""
    q = quotes.filter(F.col("book_key").isNotNull() & F.col("market_key").isNotNull())
    return q.groupBy("book_key", "market_key").agg(
        F.count_distinct("payload_id", "event_pos").alias("n_events"),
        F.count_distinct("payload_id").alias("n_payloads"),
        F.count(F.lit(1)).alias("n_outcomes"),
    )


def best_prop_price_by_game(prop_quotes: DataFrame) -> DataFrame:
    """Best first-inning yes price per game and day across books (smallest book name on ties)."""
    return prop_quotes.groupBy(*MATCHUP).agg(
        F.max("yrfi_odds").alias("best_yrfi_odds"),
        F.min_by("book", F.struct((-F.col("yrfi_odds")).alias("o"), F.col("book").alias("b"))).alias("best_book"),
        F.max("nrfi_odds").alias("best_nrfi_odds"),
        F.count_distinct("book").alias("n_books"),
        F.count(F.lit(1)).alias("n_quotes"),
    )


def tiered(df: DataFrame, prob: str = "yrfi_prob") -> DataFrame:
    """Adds nrfi_prob = 1 - p and the probability tiers of both."""
    return (
        df.withColumn("nrfi_prob", complement(prob))
        .withColumn("yrfi_tier", probability_tier(prob))
        .withColumn("nrfi_tier", probability_tier("nrfi_prob"))
    )


def value_targets(predictions: DataFrame, market: DataFrame) -> DataFrame:
    """Predictions of the games the market lists, with the market total (else the prediction's)
    and both probability tiers. `market` has one row per exact matchup."""
    picks = predictions.select(*MATCHUP, F.col("total").alias("_own_total"), "yrfi_prob").distinct()
    joined = picks.join(market.select(*MATCHUP, "total"), MATCHUP, "inner")
    out = tiered(joined.withColumn("total", F.coalesce("total", "_own_total")))
    return out.select(*MATCHUP, "total", "yrfi_prob", "yrfi_tier", "nrfi_prob", "nrfi_tier")


def value_bets(picks: DataFrame, props: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Model against market on the first-inning run, ranked by expected value.

    Quotes fetched on a game's own (New York) day and starting that UTC day count; with `day`
    only that date is compared, otherwise every date with quotes. Per matchup the latest fetch
    (then the largest payload_id, then the later event of a response listing the matchup
    twice) stands; it is matched to the distinct picks of the matchup.
    """
    q = props.filter(F.col("fetched_date") == F.col("game_date"))
    if day is not None:
        q = q.filter(F.col("game_date") == F.lit(day))
    latest = last_per_key(
        q.select(*MATCHUP, "fetched_at", "payload_id", "event_pos", "yrfi_odds"),
        MATCHUP,
        ["fetched_at", "payload_id", "event_pos"],
    )
    joined = picks.select(*MATCHUP, "yrfi_prob").distinct().join(latest, MATCHUP, "inner")
    return joined.select(
        *MATCHUP,
        "yrfi_prob",
        "yrfi_odds",
        implied_probability("yrfi_odds").alias("market_yrfi_prob"),
        expected_value("yrfi_prob", "yrfi_odds").alias("model_ev"),
    ).orderBy(F.desc_nulls_last("model_ev"), *MATCHUP)

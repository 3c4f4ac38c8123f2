"""Odds and market jobs over landed odds responses, prop pages and the stored odds table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inningflow.config import SEASON
from inningflow.operators import markets, odds_lines, results
from inningflow.operators.games import type_games
from inningflow.operators.sequence import append_sequence
from inningflow.sources import store
from inningflow.sources.boxscore_pages import extract_boxscores, latest_pages
from inningflow.sources.csv import read_csv_table, write_csv_table
from inningflow.sources.odds_feed import flatten_odds_quotes as _flatten
from inningflow.sources.odds_feed import rejected_payloads, with_events
from inningflow.sources.prop_pages import extract_prop_quotes as _extract_props
from inningflow.sources.scoreboards import scoreboard_starts
from inningflow.sources.tables import read_table, spread


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_games(read_table(spark, tables_dir, "boxscores"))


def dedup_odds_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored odds table collapsed to its last landed line per exact matchup."""
    return odds_lines.dedup_odds_lines(read_table(spark, tables_dir, "odds_lines"))


def missing_odds_dates(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SEASON.start,
    end: dt.date = SEASON.end,
    update_existing: bool = False,
) -> DataFrame:
    """Dates in the season without any stored odds line, so only they are fetched."""
    return odds_lines.missing_odds_dates(read_table(spark, tables_dir, "odds_lines"), start, end, update_existing)


def odds_with_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored odds line with final scores and records through normalised matchup keys."""
    return odds_lines.odds_with_scores(read_table(spark, tables_dir, "odds_lines"), _typed(spark, tables_dir))


def exchange_as_csv(lines: DataFrame, path: str) -> DataFrame:
    """Write odds lines as header CSV in a new folder, and read them back by column name.

    Headers are written for people, such as `Game Date` and `ML Home`; `ingest_seq` keeps its name.
    """
    titles = {c: c if c == "ingest_seq" else c.replace("_", " ").title().replace("Ml ", "ML ") for c in lines.columns}
    write_csv_table(lines.withColumnsRenamed(titles), path)
    schema = T.StructType([T.StructField(titles[f.name], f.dataType) for f in lines.schema.fields])
    return read_csv_table(lines.sparkSession, path, schema, require_all=True).toDF(*lines.columns)


def odds_scores_csv_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The odds table with final scores, handed on as header CSV and read back."""
    folder = store.location(spark, tables_dir, "exports", "odds_with_scores", uuid.uuid4().hex)
    return exchange_as_csv(odds_with_scores(spark, tables_dir), folder)


def odds_scores_with_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds lines with final scores even where a feed names a club differently; writes the table and
    an audit of the aliases learnt from the schedule."""
    lines, aliases = results.scores_with_aliases(read_table(spark, tables_dir, "odds_lines"), _typed(spark, tables_dir))
    store.write_table(aliases, store.location(spark, tables_dir, "reports", "team_aliases"))
    out = store.write_and_reload(lines.drop("has_game"), store.location(spark, tables_dir, "tables", "odds_scores_with_aliases"))
    return out.select("ingest_seq", *odds_lines.ODDS_KEY, "alias", "home_record", "home_score", "away_record", "away_score")


def season_lines_with_results(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """The season's odds with results, rebuilt from landed responses and pages: opening and closing
    line of every event and the game it was about; writes the table."""
    lines = markets.pick_book_lines(spread(read_table(spark, tables_dir, "odds_payloads")), read_table(spark, tables_dir, "bookmakers"))
    starts = scoreboard_starts(spread(read_table(spark, tables_dir, "scoreboard_payloads")))
    games = latest_pages(extract_boxscores(spread(read_table(spark, tables_dir, "boxscore_pages"))))
    out = results.with_results(results.opening_and_closing(lines), starts, games, as_of)
    return store.write_and_reload(out, store.location(spark, tables_dir, "tables", "season_lines_with_results"))


def unmatched_odds_matchups(spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of) -> DataFrame:
    """Past odds lines whose normalised matchup finds no game."""
    return odds_lines.unmatched_odds_matchups(read_table(spark, tables_dir, "odds_lines"), _typed(spark, tables_dir), as_of)


def patched_lines(odds: DataFrame, typed: DataFrame) -> DataFrame:
    return odds_lines.patch_scores(odds_lines.odds_with_scores(odds, typed), typed)


def patched_market_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds lines with missing scores filled from the game table, each side on its own."""
    typed = _typed(spark, tables_dir)
    return patched_lines(read_table(spark, tables_dir, "odds_lines"), typed).select(
        "ingest_seq", "game_date", "home_team", "away_team", "away_score", "home_score"
    )


def ats_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Against-the-spread training rows from odds lines with final scores."""
    return odds_lines.ats_training_set(odds_with_scores(spark, tables_dir))


def ats_cover_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's record against the spread over stored lines with final scores."""
    return odds_lines.ats_cover_by_team(odds_with_scores(spark, tables_dir))


def flatten_odds_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed odds response unnested to one row per event, book, market and outcome."""
    return _flatten(spread(read_table(spark, tables_dir, "odds_payloads")))


def pick_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide line per event of every decimal response, from the most preferred listed book."""
    lines = markets.pick_book_lines(spread(read_table(spark, tables_dir, "odds_payloads")), read_table(spark, tables_dir, "bookmakers"))
    return lines.select("payload_id", "event_pos", *odds_lines.ODDS_COLUMNS[1:])


def odds_snapshot_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.date = SEASON.as_of, cutoff: str = SEASON.cutoff
) -> DataFrame:
    """The decimal response standing for each league-date's market at the cutoff."""
    return markets.odds_snapshot_as_of(spread(read_table(spark, tables_dir, "odds_payloads")), as_of, cutoff)


def refreshed_odds(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SEASON.start,
    end: dt.date = SEASON.end,
    as_of: dt.date = SEASON.as_of,
    update_existing: bool = False,
    cutoff: str = SEASON.cutoff,
) -> DataFrame:
    """The stored odds table after backfilling the dates it lacks (not written).

    Only responses requested for a missing date are read: the date spine (one row per day of
    the range) is broadcast into a semi-join, and those bodies are parsed once into a staged
    table that the snapshot choice, the reject log and the line picking all read. For each
    missing date and league the snapshot standing at the cutoff gives the batch, which follows
    the stored rows in (requested_date, league, event_pos) order; the last row per exact
    matchup key is kept. New rows are numbered above the stored ones.
    """
    existing = read_table(spark, tables_dir, "odds_lines")
    missing = odds_lines.missing_odds_dates(existing, start, end, update_existing).withColumnRenamed(
        "game_date", "requested_date"
    )
    wanted = read_table(spark, tables_dir, "odds_payloads").join(F.broadcast(missing), "requested_date", "left_semi")
    parsed = store.write_and_reload(
        with_events(spread(wanted)).drop("body"),
        store.location(spark, tables_dir, "staging", f"odds_payloads-{start}-{end}-{update_existing}"),
    )
    store.write_table(rejected_payloads(parsed), store.location(spark, tables_dir, "quarantine", "odds_payloads"))
    chosen = markets.odds_snapshot_as_of(parsed, as_of, cutoff)
    batch_payloads = parsed.join(chosen.select("payload_id"), "payload_id", "left_semi")
    batch = markets.pick_book_lines(batch_payloads, read_table(spark, tables_dir, "bookmakers"))
    base = existing.agg(F.coalesce(F.max("ingest_seq"), F.lit(0)).alias("base"))
    numbered = append_sequence(batch, base, ["requested_date", "league", "event_pos"])
    candidates = existing.select(*odds_lines.ODDS_COLUMNS, F.lit(0).alias("_src")).unionByName(
        numbered.select(*odds_lines.ODDS_COLUMNS, F.lit(1).alias("_src"))
    )
    last = odds_lines.last_per_key(candidates, odds_lines.ODDS_KEY, ["_src", "ingest_seq"])
    return last.select(*odds_lines.ODDS_COLUMNS)


def ingest_odds(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SEASON.start,
    end: dt.date = SEASON.end,
    as_of: dt.date = SEASON.as_of,
    update_existing: bool = False,
) -> DataFrame:
    """Backfill and refresh the stored odds table; writes it, its reject log and odds with scores."""
    out = store.write_and_reload(
        refreshed_odds(spark, tables_dir, start, end, as_of, update_existing),
        store.location(spark, tables_dir, "tables", "odds_lines"),
    )
    store.write_table(
        odds_lines.odds_with_scores(out, _typed(spark, tables_dir)),
        store.location(spark, tables_dir, "tables", "odds_with_scores"),
    )
    return out


def ingest_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market totals from live odds (first book with a usable line); writes the totals table."""
    out = markets.event_totals_first(spread(read_table(spark, tables_dir, "odds_payloads")))
    return store.write_and_reload(out, store.location(spark, tables_dir, "tables", "totals"))


def ingest_slate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily slate with start times and the last listing book's total; writes the slate table."""
    out = markets.event_totals_last(spread(read_table(spark, tables_dir, "odds_payloads")))
    return store.write_and_reload(out, store.location(spark, tables_dir, "tables", "slate_totals"))


def prop_quotes_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yes and no prices of the first-inning prop market per event of landed odds responses."""
    return markets.prop_quotes_from_feed(spread(read_table(spark, tables_dir, "odds_payloads")))


def market_implied_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implied probabilities and the bookmaker's margin of every first-inning prop quote."""
    return markets.market_implied_probabilities(prop_quotes_from_feed(spark, tables_dir))


def book_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each bookmaker quotes each market."""
    return markets.book_coverage(flatten_odds_quotes(spark, tables_dir))


def extract_prop_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-inning run prices per game and book from landed prop pages; writes the prop quotes table."""
    out = _extract_props(spread(read_table(spark, tables_dir, "prop_pages")))
    return store.write_and_reload(out, store.location(spark, tables_dir, "tables", "prop_quotes"))


def best_prop_price_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best first-inning yes price per game and day across books."""
    return markets.best_prop_price_by_game(_extract_props(spread(read_table(spark, tables_dir, "prop_pages"))))

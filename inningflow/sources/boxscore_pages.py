"""Landed box score pages: teams, records, runs and first-inning runs.

Page layout: team names in `h2.ScoreCell__TeamName` (away first), records in
`div.Gamestrip__Record` ('W-L, w-l Away'), runs in `div.Gamestrip__Score`, and the
linescore in the first table whose class is exactly 'Table Table--align-center', with
innings in its header row and the away, then home, rows in its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningflow.functions.markup import Element, Scan, read_pages, text

_PAGE = Scan(
    Element("h2", "ScoreCell__TeamName"),
    Element("div", "Gamestrip__Record"),
    Element("div", "Gamestrip__Score"),
    Element("table", classes="Table Table--align-center"),
)
_TABLE = Scan(*map(Element, ("thead", "tbody", "tr", "th", "td")))
_TEXTS = "struct<names: array<string>, records: array<string>, scores: array<string>, has_table: boolean, innings: array<string>, away_cells: array<string>, home_cells: array<string>>"


def _linescore(table: str) -> dict:
    """Texts of the header cells and of the first two body rows' cells; null without two rows."""
    heads, bodies, rows, *cells = _TABLE.spans(table)
    inside = lambda spans, outer: [s for o in outer[:1] for s in spans if o[0] <= s[0] and s[1] <= o[1]]
    texts = lambda spans, row: [text(table[a:b]) for a, b in inside(spans, [row])]
    header, body = inside(rows, heads)[:1], inside(rows, bodies)[:2]
    away, home = [texts(cells[1], row) for row in body] if len(body) == 2 else (None, None)
    return {"innings": [x for row in header for x in texts(cells[0], row)], "away_cells": away, "home_cells": home}


def read_page(page: str) -> dict:
    """Texts of a page's team names, records, scores and linescore."""
    names, records, scores, tables = _PAGE.markups(page)
    texts = {k: [text(x) for x in v] for k, v in (("names", names), ("records", records), ("scores", scores))}
    return texts | {"has_table": bool(tables)} | _linescore(tables[0] if tables else "")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every page with its extracted columns, each page scanned once; `n_team_names < 2` marks a page that yields no game.

    `away_cell` and `home_cell` are the first-inning cells as written, both null unless the page has
    both; `away_1st` and `home_1st` are their runs, 0 for anything but digits.
    """
    at = F.array_position("t.innings", "1").cast("int")
    cell = lambda side: F.when(at > 0, F.get(F.col(f"t.{side}_cells"), at - 1))
    nth = lambda what, i: F.get(F.col(f"t.{what}"), F.lit(i))

    def score(i: int) -> Column:
        digits = F.regexp_replace(nth("scores", i), r"[^0-9]", "")
        return F.when(F.col("t.has_table"), digits.try_cast("int"))

    def runs(side: str) -> Column:
        return F.when(F.col(f"{side}_cell").rlike(r"^[0-9]+$"), F.coalesce(F.col(f"{side}_cell").try_cast("int"), F.lit(0))).otherwise(F.lit(0))

    read = pages.select("page_id", "game_id", "requested_date", "fetched_at", read_pages(read_page, _TEXTS).alias("t")).select(
        "page_id",
        "game_id",
        "requested_date",
        "fetched_at",
        F.size("t.names").alias("n_team_names"),
        nth("names", 0).alias("away_team"),
        nth("names", 1).alias("home_team"),
        *[F.coalesce(F.substring_index(nth("records", i), ",", 1), F.lit("")).alias(f"{side}_record") for i, side in enumerate(("away", "home"))],
        score(0).alias("away_score"),
        score(1).alias("home_score"),
        *[F.when(cell("away").isNotNull() & cell("home").isNotNull(), cell(side)).alias(f"{side}_cell") for side in ("away", "home")],
    )
    return read.select("*", runs("away").alias("away_1st"), runs("home").alias("home_1st"))


BOXSCORE_COLUMNS = [
    "page_id",
    "game_id",
    "requested_date",
    "fetched_at",
    "away_team",
    "home_team",
    "away_record",
    "home_record",
    "away_score",
    "home_score",
    "away_1st",
    "home_1st",
]


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("n_team_names") >= 2).select(*BOXSCORE_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    reason = F.when(F.col("n_team_names") == 0, F.lit("no team name heading")).otherwise(
        F.lit("only one team name heading")
    )
    return parsed.filter(F.col("n_team_names") < 2).select(
        "page_id", "game_id", "fetched_at", reason.alias("reject_reason")
    )


def extract_boxscores(pages: DataFrame) -> DataFrame:
    """One row per page with at least two team-name headings; map-side only."""
    return accepted(parse_pages(pages))


def boxscore_rejects(pages: DataFrame) -> DataFrame:
    """The pages extract_boxscores leaves out, with the reason, for the quarantine table."""
    return rejected(parse_pages(pages))


def latest_pages(extracted: DataFrame) -> DataFrame:
    """Newest extracted page per game, by fetch time then page id."""
    others = [c for c in extracted.columns if c != "game_id"]
    return extracted.groupBy("game_id").agg(
        F.max_by(F.struct(*others), F.struct("fetched_at", "page_id")).alias("p")
    ).select("game_id", "p.*")

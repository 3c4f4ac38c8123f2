"""Odds lines tied to the games they are about, although feeds name clubs their own way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningflow.functions.dates import local_date
from inningflow.functions.text import normalise_team, strip_ws
from inningflow.operators.games import normalised_scores
from inningflow.operators.odds_lines import attach_scores

ROLES = ("home", "away")
SEASON_LINE_COLUMNS = [
    "league", "event_id", "game_id", "game_date", "commence_time", "home_team", "away_team", "bookmaker_used", "open_ml_home",
    "open_total", "ml_home", "ml_away", "spread_home", "total", "home_score", "away_score",
]


def opening_and_closing(lines: DataFrame) -> DataFrame:
    """One row per (league, event): its last line before the start, with the first one's prices.

    `lines` are `markets.pick_book_lines` rows. Lines are ordered by the time they describe, then
    by fetch, response and position in it. Both ends come from one partial aggregation.
    """
    order = ["snapshot_time", "fetched_at", "payload_id", "event_pos"]
    before = lines.filter(F.col("event_id").isNotNull() & (F.col("snapshot_time") < F.col("commence_time")))
    closing = ["commence_time", "home_team", "away_team", "bookmaker_used", "ml_home", "ml_away", "spread_home", "total"]
    return (
        before.groupBy("league", "event_id")
        .agg(F.max(F.struct(*order, *closing)).alias("last"), F.min(F.struct(*order, "ml_home", "total")).alias("first"))
        .select("league", "event_id", *[f"last.{c}" for c in closing], F.col("first.ml_home").alias("open_ml_home"), F.col("first.total").alias("open_total"))
    )


def _last_word(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def with_results(events: DataFrame, starts: DataFrame, games: DataFrame, as_of: dt.date) -> DataFrame:
    """Events with the id, full names and final score of the one game that fits.

    `starts` says which league lists which game at which time; `games` holds each game's names and
    scores. A game fits an event of its league and start time if both its names equal the event's
    or end with them as whole words, whatever the case. Doubleheaders differ in their start times.
    When no game or several fit, the event keeps its own names and has no score. Scores of games
    from `as_of` on aren't final and stay out.

    Names that fit share their last word, so the join takes it as part of its key and never pairs
    all games of a slate.
    """
    name = lambda c: F.lower(strip_ws(c))
    listed = starts.join(games.select("game_id", "home_team", "away_team", "home_score", "away_score"), "game_id").select(
        "league", F.col("start_time").alias("commence_time"), *[_last_word(name(f"{r}_team")).alias(f"{r}_word") for r in ROLES],
        F.struct("game_id", "home_team", "away_team", "home_score", "away_score").alias("game"),
    )
    keyed = events.select("*", *[_last_word(name(f"{r}_team")).alias(f"{r}_word") for r in ROLES])

    def fits(role: str) -> Column:
        ours, theirs = name(f"{role}_team"), name(f"game.{role}_team")
        return (theirs == ours) | theirs.endswith(F.concat(F.lit(" "), ours))

    found = (
        keyed.join(listed, ["league", "commence_time", "home_word", "away_word"])
        .filter(fits("home") & fits("away"))
        .groupBy("league", "event_id")
        .agg(F.min("game").alias("game"), F.count(F.lit(1)).alias("n_fitting"))
        .filter(F.col("n_fitting") == 1)
    )
    day = local_date("commence_time")
    out = events.join(found, ["league", "event_id"], "left").withColumns({
        "game_id": F.col("game.game_id"),
        "game_date": day,
        **{f"{r}_team": F.coalesce(f"game.{r}_team", f"{r}_team") for r in ROLES},
        **{f"{r}_score": F.when(day < F.lit(as_of), F.col(f"game.{r}_score")) for r in ROLES},
    })
    return out.select(*SEASON_LINE_COLUMNS)


def _unknown_names(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Lines with exactly one team that no game knows: `name`, its `role` and the `opponent`."""
    known = games.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    both = lines.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    for role in ROLES:
        both = both.join(known.select(F.col("team").alias(f"{role}_team"), F.lit(True).alias(f"{role}_known")), f"{role}_team", "left")
    home, away = F.col("home_known").isNotNull(), F.col("away_known").isNotNull()
    return both.filter(home != away).select(
        "game_date",
        F.when(home, F.lit("away")).otherwise(F.lit("home")).alias("role"),
        F.when(home, F.col("away_team")).otherwise(F.col("home_team")).alias("name"),
        F.when(home, F.col("home_team")).otherwise(F.col("away_team")).alias("opponent"),
    ).distinct()


def _sides(games: DataFrame) -> DataFrame:
    """Each game seen from both sides: date, role, club and opponent."""
    side = lambda role, other: F.struct(F.lit(role).alias("role"), F.col(f"{role}_team").alias("club"), F.col(f"{other}_team").alias("opponent"))
    return games.select("game_date", F.inline(F.array(side("home", "away"), side("away", "home")))).distinct()


def infer_aliases(lines: DataFrame, games: DataFrame, min_fits: int = 3) -> tuple[DataFrame, DataFrame]:
    """Learn from the schedule which clubs an unknown name in odds lines stands for.

    Both tables have normalised names. A club fits a line if it played the line's other team on
    that date in the unknown name's role. Over the distinct dates and opponents of a name's lines,
    `fits` counts those where the club fits and `chances` those whose opponent it ever plays. A
    name stands for a club with at least `min_fits` fits that make up half its chances or more; it
    may stand for several clubs of leagues that never meet.

    Returns the aliases (name, club, fits, chances) and the lines they solve (game_date, role,
    name, opponent, club): those that exactly one of the name's clubs fits.
    """
    unknown, sides = _unknown_names(lines, games), _sides(games)
    fitting = unknown.join(sides, ["game_date", "role", "opponent"])
    met = F.struct("game_date", "opponent")
    fits = fitting.groupBy("name", "club").agg(F.count_distinct(met).alias("fits")).filter(F.col("fits") >= min_fits)
    # Chances: the name's dates per opponent, summed over the opponents that a candidate club plays.
    dates = unknown.groupBy("name", "opponent").agg(F.count_distinct("game_date").alias("n"))
    plays = sides.select("club", "opponent").distinct()
    chances = fits.join(plays, "club").join(dates, ["name", "opponent"]).groupBy("name", "club").agg(F.sum("n").alias("chances"))
    aliases = fits.join(chances, ["name", "club"]).filter(2 * F.col("fits") >= F.col("chances")).select("name", "club", "fits", "chances")
    solved = (
        fitting.join(aliases.select("name", "club"), ["name", "club"])
        .groupBy("game_date", "role", "name", "opponent")
        .agg(F.min("club").alias("club"), F.count_distinct("club").alias("n_clubs"))
        .filter(F.col("n_clubs") == 1)
        .drop("n_clubs")
    )
    return aliases, solved


def scores_with_aliases(odds: DataFrame, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Odds lines with records and scores, also where a feed names one club differently; and the
    aliases that were learnt (see `infer_aliases`). `alias` is the name that a club replaced."""
    lines = odds.withColumns({f"{r}_team": normalise_team(f"{r}_team") for r in ROLES})
    games = normalised_scores(typed).select("game_date", "home_team", "away_team")
    aliases, solved = infer_aliases(lines, games)
    for role, other in (ROLES, ROLES[::-1]):
        mine = solved.filter(F.col("role") == role).select(
            "game_date", F.col("name").alias(f"{role}_team"), F.col("opponent").alias(f"{other}_team"), F.col("club").alias(f"{role}_club")
        )
        lines = lines.join(mine, ["game_date", "home_team", "away_team"], "left")
    named = lines.select(
        *[c for c in odds.columns if c not in ("home_team", "away_team")],
        *[F.coalesce(f"{r}_club", f"{r}_team").alias(f"{r}_team") for r in ROLES],
        F.when(F.col("home_club").isNotNull(), F.col("home_team")).when(F.col("away_club").isNotNull(), F.col("away_team")).alias("alias"),
    )
    return attach_scores(named, typed), aliases

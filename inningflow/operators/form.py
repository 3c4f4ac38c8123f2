"""Team first-inning form: rolling windows per role, profiles and role means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningflow.operators.rolling import rolling_means

FEATURES = ["away_yrfi_rate", "away_avg_1st", "home_yrfi_rate", "home_avg_1st"]
GAME_ORDER = ["game_date", "game_id", "ingest_seq"]


def _role_values(role: str) -> dict[str, str]:
    return {f"{role}_yrfi_rate": "yrfi", f"{role}_avg_1st": f"{role}_1st"}


def rolling_form(
    games: DataFrame,
    n: int = 10,
    min_periods: int = 3,
    include_current: bool = True,
) -> DataFrame:
    """Each side's mean label and mean own first-inning runs over its last `n` rows in that role.

    Rows of a team in a role are ordered by (game_date, game_id, ingest_seq). With
    `include_current` the window ends at the game itself (the label leaks into its own
    features); without it the window is the `n` rows before. A mean over fewer than
    `min_periods` rows is null.

    Windows run per (team, month) with the preceding rows attached (see
    `inningflow.operators.rolling`), so a busy team spreads over many tasks; the roles are
    computed independently and joined back on the unique ingest_seq.
    """
    month = F.date_trunc("month", F.col("game_date"))
    out = games
    for role in ("away", "home"):
        rows = games.select(*GAME_ORDER, f"{role}_team", f"{role}_1st", "yrfi")
        means = rolling_means(
            rows, f"{role}_team", GAME_ORDER, _role_values(role), n, min_periods, include_current, month
        ).select("ingest_seq", *_role_values(role))
        out = out.join(means, "ingest_seq")
    return out


def training_set(typed: DataFrame, include_current: bool = True) -> DataFrame:
    """Pregame training rows: rolling form for both sides, rows with any null feature dropped."""
    form = rolling_form(typed, include_current=include_current)
    return form.dropna(subset=FEATURES).select(
        "ingest_seq", "game_id", "game_date", "away_team", "home_team", *FEATURES, "yrfi"
    )


def by_role(typed: DataFrame) -> DataFrame:
    """One row per game and side: team, role ('away' or 'home'), own first-inning runs, label."""
    return typed.select(
        *GAME_ORDER,
        "yrfi",
        F.inline(
            F.array(
                F.struct(F.col("away_team").alias("team"), F.lit("away").alias("role"), F.col("away_1st").alias("runs")),
                F.struct(F.col("home_team").alias("team"), F.lit("home").alias("role"), F.col("home_1st").alias("runs")),
            )
        ),
    )


def team_profiles(typed: DataFrame) -> DataFrame:
    """Whole-table profile per team and role: label rate, own mean first-inning runs, rows.

    A partial (map-side) aggregation; the output has one row per team and role.
    """
    return by_role(typed).groupBy("team", "role").agg(
        F.avg("yrfi").alias("yrfi_rate"), F.avg("runs").alias("avg_1st"), F.count(F.lit(1)).alias("n_rows")
    )


def profiles_before(games: DataFrame, as_of: dt.date) -> DataFrame:
    """Every game with its teams' profiles as they stood before its day, and its own label.

    A profile covers the team's played games in the same role dated before both the game and
    `as_of`: how many, their label rate and the team's own mean first-inning runs. Without any, the
    count is 0 and the means are null. `yrfi` is null for games not played or not before `as_of`.

    Games are summed per team, role and day, and running sums of the earlier days are joined back,
    so no window holds more than a row per day and results of a day never reach its own features.
    """
    final = F.col("is_played") & (F.col("game_date") < F.lit(as_of))
    out = games
    for role in ("away", "home"):
        earlier = Window.partitionBy(f"{role}_team").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
        days = games.groupBy(f"{role}_team", "game_date").agg(
            F.count_if(final).alias("n"), F.sum(F.when(final, F.col("yrfi"))).alias("runs"), F.sum(F.when(final, F.col(f"{role}_1st"))).alias("first")
        )
        n = F.coalesce(F.sum("n").over(earlier), F.lit(0))
        sums = days.select(
            f"{role}_team", "game_date", n.alias(f"{role}_games"),
            F.try_divide(F.sum("runs").over(earlier), n).alias(f"{role}_yrfi_rate"),
            F.try_divide(F.sum("first").over(earlier), n).alias(f"{role}_avg_1st"),
        )
        out = out.join(sums, [f"{role}_team", "game_date"], "left")
    features = [f"{role}_{what}" for role in ("away", "home") for what in ("games", "yrfi_rate", "avg_1st")]
    return out.select("game_id", "game_date", "away_team", "home_team", *features, F.when(final, F.col("yrfi")).alias("yrfi"))


def team_form_as_of(typed: DataFrame, as_of: dt.date, n: int = 10, min_periods: int = 3) -> DataFrame:
    """Each team's form per role over its last `n` games before `as_of`.

    The row_number filter lets Spark keep only the top `n` rows per group on the map side
    before the shuffle (window group limit), so a busy team costs no more than a quiet one.
    """
    rows = by_role(typed.filter(F.col("game_date") < F.lit(as_of)))
    w = Window.partitionBy("team", "role").orderBy(*[F.desc(c) for c in GAME_ORDER])
    last = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    enough = F.count(F.lit(1)) >= min_periods
    return last.groupBy("team", "role").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.when(enough, F.avg("yrfi")).alias("yrfi_rate"),
        F.when(enough, F.avg("runs")).alias("avg_1st"),
        F.max("game_date").alias("last_game_date"),
    )


def role_means(typed_with_label: DataFrame) -> DataFrame:
    """Baseline features on every labelled game: each side's whole-table mean runs in its role.

    Means are a grouped aggregate joined back by team (the aggregate has one row per team,
    so the join is broadcast at run time); no window puts a team's games in one task.
    """
    games = typed_with_label.filter(F.col("stored_yrfi").isNotNull()).withColumn("yrfi", F.col("stored_yrfi"))
    away = games.groupBy("away_team").agg(F.avg("away_1st").alias("away_avg_1st"))
    home = games.groupBy("home_team").agg(F.avg("home_1st").alias("home_avg_1st"))
    return games.join(away, "away_team").join(home, "home_team").select(
        "ingest_seq", "game_date", "away_team", "home_team", "away_avg_1st", "home_avg_1st", "yrfi"
    )

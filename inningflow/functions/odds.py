"""Betting arithmetic on American odds, and probability tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def implied_probability(odds: Column | str) -> Column:
    """Break-even probability of American odds, bookmaker margin kept in.

    +150 -> 100/250 = 0.4; -120 -> 120/220; 0 -> 0.
    """
    o = _c(odds).cast("double")
    return F.when(o > 0, F.lit(100.0) / (o + 100.0)).otherwise(F.abs(o) / (F.abs(o) + 100.0))


def payout_multiple(odds: Column | str) -> Column:
    """Profit per unit staked: o/100 for positive odds, 100/|o| for negative, null for 0."""
    o = _c(odds).cast("double")
    return F.when(o > 0, o / 100.0).when(o < 0, F.lit(100.0) / F.abs(o))


def expected_value(prob: Column | str, odds: Column | str) -> Column:
    """Expected profit per unit of a bet that wins with probability p at American odds o."""
    p = _c(prob)
    return p * payout_multiple(odds) - (F.lit(1.0) - p)


def probability_tier(prob: Column | str) -> Column:
    """Tier 5, 4, 3, 2 at or above 0.8, 0.6, 0.4, 0.2; anything else, null and NaN included, is 1."""
    p = _c(prob)
    return (
        F.when(F.isnan(p), F.lit(1))
        .when(p >= 0.8, F.lit(5))
        .when(p >= 0.6, F.lit(4))
        .when(p >= 0.4, F.lit(3))
        .when(p >= 0.2, F.lit(2))
        .otherwise(F.lit(1))
    )


def complement(prob: Column | str) -> Column:
    """Probability of the opposite outcome, computed in DOUBLE (so 1 - 0.8 < 0.2)."""
    return F.lit(1.0) - _c(prob).cast("double")


def american_odds(text: Column | str) -> Column:
    """Price text such as '+115', '-130' or '−130' (Unicode minus) as INT; 'EVEN' gives null."""
    t = F.regexp_replace(_c(text), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    t = F.translate(F.regexp_replace(t, r"\+", ""), "−", "-")
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("int"))

"""Text clean-up expressions shared by every job that touches team names or scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII space and controls, every Unicode
# separator (non-breaking spaces included) and the C1 next-line character.
_WS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# A run of letters, or a run of anything else; title-casing works run by run.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, non-breaking spaces included (Spark's trim only drops ' ')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_WS, "")


def title_case_runs(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    'st. louis' -> 'St. Louis', 'd-backs' -> 'D-Backs', 'PORT X' -> 'Port X'. Unlike
    initcap, a letter after any non-letter (hyphen, dot, digit) starts a new word.
    """
    col = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(col, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def normalise_team(c: Column | str) -> Column:
    """Matchup-key form of a team name: trimmed, then title-cased run by run."""
    return title_case_runs(strip_ws(c))

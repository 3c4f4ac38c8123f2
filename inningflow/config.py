"""Run calendar of a season: the dates jobs use when the caller does not pass their own."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Season:
    """`start`..`end` is the span backfills cover; `as_of` is the run's current day (today's
    games are live, later ones unplayed); `report_day` is the dashboard's selected day."""

    start: dt.date = dt.date(2026, 3, 26)
    end: dt.date = dt.date(2026, 7, 2)
    as_of: dt.date = dt.date(2026, 7, 1)
    report_day: dt.date = dt.date(2026, 6, 30)
    cutoff: str = "16:00"
    seed: int = 42
    test_fraction: float = 0.2

    @property
    def refresh_start(self) -> dt.date:
        """Yesterday: the daily refresh re-reads yesterday to tomorrow."""
        return self.as_of - dt.timedelta(days=1)

    @property
    def refresh_end(self) -> dt.date:
        return self.as_of + dt.timedelta(days=1)


SEASON = Season()

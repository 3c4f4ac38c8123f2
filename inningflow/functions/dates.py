"""Time handling. Landed timestamps are UTC wall-clock values without a zone (TIMESTAMP_NTZ).

Every expression here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EASTERN = "America/New_York"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(utc_ntz: Column | str, zone: str = EASTERN) -> Column:
    """Calendar date in `zone` of a UTC wall-clock timestamp."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(utc_ntz)))


def utc_date(utc_ntz: Column | str) -> Column:
    """UTC calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_c(utc_ntz))


def iso_to_utc(text: Column | str) -> Column:
    """ISO-8601 text such as '2026-04-20T01:38:00Z' as a UTC wall-clock TIMESTAMP_NTZ; bad text is null.

    Text without a zone is UTC."""
    zoned = F.when(_c(text).rlike(r"(?i)(z|[+-][0-9]{2}(:?[0-9]{2})?)\s*$") & _c(text).contains(":"), _c(text)).otherwise(F.concat(_c(text), F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant)


def at_utc_time(day: Column | str, hhmm: str) -> Column:
    """The UTC wall-clock timestamp of `day` at `hh:mm`."""
    return F.to_timestamp_ntz(F.concat(F.date_format(_c(day), "yyyy-MM-dd"), F.lit(f" {hhmm}:00")))

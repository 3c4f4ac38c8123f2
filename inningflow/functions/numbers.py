"""Numbers landed as text: '4', '4.0', ' 4 ', 'nan', '' or 'X'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inningflow.functions.text import strip_ws


#: Plain decimal notation; a cast alone would also take '4d', '3f' and '0x1p3'.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def text_int(c: Column | str) -> Column:
    """Integer value of landed text; null, empty, 'nan' and unreadable text give null."""
    col = F.col(c) if isinstance(c, str) else c
    text = strip_ws(col)
    d = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(2.0**31))
    return F.when(finite, d.try_cast("int"))


def text_int_or_zero(c: Column | str) -> Column:
    """As text_int, with anything unreadable read as 0 (first-inning runs)."""
    return F.coalesce(text_int(c), F.lit(0))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it neither sorts above every number nor poisons a mean."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def yrfi_flag(away_1st: Column | str, home_1st: Column | str) -> Column:
    """1 when the first inning produced a run for either side, else 0 (null runs count as none)."""
    a = F.col(away_1st) if isinstance(away_1st, str) else away_1st
    h = F.col(home_1st) if isinstance(home_1st, str) else home_1st
    return F.when(a + h > 0, F.lit(1)).otherwise(F.lit(0))

"""Header CSV tables, as earlier runs of the pipeline kept them.

Columns are bound by header name, never by position: files written by different jobs put
the same columns in different orders. Every field is read as text and cast to the schema
with safe casts, so an unreadable value becomes null instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inningflow.functions.text import strip_ws

#: Quotes are doubled inside quoted fields, which may span lines; spaces belong to the text.
_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, require_all: bool = False) -> DataFrame:
    """Scan header CSV files at `path` into `schema`.

    Header names are matched after trimming white space; schema columns missing from the
    files come out null, or raise ValueError with `require_all`. Extra file columns are
    dropped; empty fields and NaN are null.
    """
    raw = spark.read.options(**_FORMAT, multiLine=True, inferSchema=False, mode="PERMISSIVE").csv(path)
    by_name = {c.strip(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if require_all and missing:
        raise ValueError(f"no column {', '.join(missing)} in {path}")
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.when(F.col(f"`{src}`") != "", F.col(f"`{src}`"))
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)):
            number = strip_ws(text).try_cast("double")
            ok = number.isNotNull() & ~F.isnan(number)
            cols.append(F.when(ok, number.try_cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            number = strip_ws(text).try_cast("double")
            cols.append(F.when(~F.isnan(number), number).alias(field.name))
        else:
            cols.append(strip_ws(text).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_csv_table(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Write `df` as header CSV files in a new folder at `path` (which must not exist).

    With `skip_empty`, nothing is written when `df` has no rows (a job that found nothing
    keeps the previous output). Returns whether anything was written.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("error").options(**_FORMAT, quoteAll=True).csv(path)
    return True

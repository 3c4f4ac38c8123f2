"""Every job that has expected-result SQL beside it must return exactly the SQL's rows (DuckDB over
the same tables), on the regular test tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from compare import diff_message, duckdb_rows, norm_rows, oracle_names, oracle_sql, spark_rows
from inningflow.plans import games, models, odds, reports

MODULES = [games, odds, reports, models]


def job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", oracle_names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    cols, expected = duckdb_rows(tables_dir, oracle_sql(name))
    got = spark_rows(job(name)(spark, tables_dir), cols)
    g, e = norm_rows(got), norm_rows(expected)
    assert g == e, diff_message(g, e)

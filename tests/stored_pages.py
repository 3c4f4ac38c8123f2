"""Box scores and prop quotes as the page jobs read them, for tests of what is built on them.

The readers themselves are tested in test_pages.py, on pages built from known rows.
"""

from pyspark.sql import SparkSession

from inningflow.plans import games


def boxscores(tables: str) -> dict:
    """page_id -> the extracted values of every accepted page."""
    rows = games.extract_boxscores(SparkSession.getActiveSession(), tables).collect()
    drop = {"page_id", "game_id", "requested_date", "fetched_at"}
    return {r.page_id: {k: v for k, v in r.asDict().items() if k not in drop} for r in rows}

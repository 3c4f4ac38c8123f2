"""The accuracy report over a handful of games with known grades."""

from __future__ import annotations

import datetime as dt

from inningflow.plans import reports


def test_accuracy_report_values(spark, tmp_path):
    before, day, as_of = dt.date(2026, 6, 9), dt.date(2026, 6, 10), dt.date(2026, 6, 12)
    picks = [
        (before, "Owls", "Bears", 8.5, 0.9),
        (day, "Owls", "Crows", None, 0.9),
        (day, "Foxes", "Bears", 9.0, 0.1),
        (day, "Crows", "Foxes", 7.5, 0.9),  # never played, so it has no grade
    ]
    spark.createDataFrame(picks, "game_date date, away_team string, home_team string, total double, yrfi_prob double").write.parquet(str(tmp_path / "yrfi_picks.parquet"))
    games = [(1, before, "Owls", "Bears", "1", 1), (2, day, "Owls", "Crows", "0", 0), (3, day, "Foxes", "Bears", "0", 0)]
    rows = [(n, n, date, away, "1-0", "3", home, "0-1", "2", runs, "0", label) for n, date, away, home, runs, label in games]
    schema = (
        "ingest_seq long, game_id long, game_date date, away_team string, away_record string, away_score string, "
        "home_team string, home_record string, home_score string, away_1st string, home_1st string, yrfi int"
    )
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "boxscores.parquet"))

    found: dict = {}
    for r in reports.accuracy_report(spark, str(tmp_path), day, as_of).collect():
        found.setdefault((r.section, r.row_key), {})[r.measure] = r.value

    slate = {key: (m["yrfi_prob"], m["total"], m["correct"]) for (section, key), m in found.items() if section == "slate"}
    assert slate == {"Owls @ Crows": (0.9, None, 0), "Foxes @ Bears": (0.1, 9.0, 1), "Crows @ Foxes": (0.9, 7.5, None)}
    assert found["daily", "2026-06-09"] == {"n_correct": 1, "n_incorrect": 0, "n_total": 1}
    assert found["daily", "2026-06-10"] == {"n_correct": 1, "n_incorrect": 1, "n_total": 3}
    assert found["cumulative", "2026-06-10"] == {"cum_correct": 2, "cum_incorrect": 1, "cum_total": 4}
    assert found["tier_accuracy", "5"] == {"correct": 1, "incorrect": 1, "total": 2, "accuracy_pct": 50.0}
    assert found["tier_accuracy", "1"] == {"correct": 1, "incorrect": 0, "total": 1, "accuracy_pct": 100.0}
    assert found["tier_accuracy", "3"] == {"correct": 0, "incorrect": 0, "total": 0, "accuracy_pct": 0.0}
    assert found["tier_summary", "5"] == {
        "daily_correct": 0, "daily_incorrect": 1, "daily_total": 1, "rolling_correct": 1, "rolling_incorrect": 1, "rolling_total": 2,
    }

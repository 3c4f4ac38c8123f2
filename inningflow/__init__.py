"""inningflow: Spark jobs for a daily baseball first-inning (YRFI) and betting-market service.

Landed box score pages, scoreboard and odds responses and prop pages become typed tables;
stored games and odds lines are kept current with keyed upserts; team form, features and
Spark ML forests give first-inning, spread and total predictions; reports grade them.

Subpackages: `functions` (Column expressions), `sources` (reading landed data and keeping
job output), `operators` (DataFrame transformations), `models` (Spark ML), `plans` (jobs
over a folder of tables) and `streaming` (incremental file-stream jobs).
"""

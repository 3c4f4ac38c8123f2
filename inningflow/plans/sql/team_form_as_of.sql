-- Each team's form per role over its last ten games before the day.
WITH typed AS (
  SELECT ingest_seq, game_id, game_date,
    regexp_replace(away_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS away_team,
    regexp_replace(home_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS home_team,
    away_record, home_record,
    CASE WHEN isfinite(TRY_CAST(regexp_replace(away_score, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) THEN CAST(trunc(TRY_CAST(regexp_replace(away_score, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS away_score,
    CASE WHEN isfinite(TRY_CAST(regexp_replace(home_score, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) THEN CAST(trunc(TRY_CAST(regexp_replace(home_score, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS home_score,
    coalesce(CASE WHEN isfinite(TRY_CAST(regexp_replace(away_1st, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) THEN CAST(trunc(TRY_CAST(regexp_replace(away_1st, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END, 0) AS away_1st,
    coalesce(CASE WHEN isfinite(TRY_CAST(regexp_replace(home_1st, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) THEN CAST(trunc(TRY_CAST(regexp_replace(home_1st, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END, 0) AS home_1st,
    coalesce(yrfi, 0) AS yrfi,
    yrfi AS stored_yrfi
  FROM boxscores
), typed2 AS (
  SELECT *, away_score IS NOT NULL AND home_score IS NOT NULL AS is_played FROM typed
), sides AS (SELECT away_team AS team, 'away' AS role, away_1st AS runs, yrfi, game_date, game_id, ingest_seq FROM typed WHERE game_date < DATE '2026-07-01' UNION ALL SELECT home_team, 'home', home_1st, yrfi, game_date, game_id, ingest_seq FROM typed WHERE game_date < DATE '2026-07-01'), r AS (SELECT *, row_number() OVER (PARTITION BY team, role ORDER BY game_date DESC, game_id DESC, ingest_seq DESC) AS rn FROM sides)
SELECT team, role, count(*)::BIGINT AS n_games, CASE WHEN count(*) >= 3 THEN avg(yrfi) END AS yrfi_rate, CASE WHEN count(*) >= 3 THEN avg(runs) END AS avg_1st, max(game_date) AS last_game_date FROM r WHERE rn <= 10 GROUP BY team, role

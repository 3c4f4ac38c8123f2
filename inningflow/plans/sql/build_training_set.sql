-- Rolling first-inning form per side over 9 PRECEDING AND CURRENT ROW, in (game_date, game_id, ingest_seq) order.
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
), f AS (SELECT *,
  count(*) OVER wa AS na, avg(yrfi) OVER wa AS ay, avg(away_1st) OVER wa AS a1,
  count(*) OVER wh AS nh, avg(yrfi) OVER wh AS hy, avg(home_1st) OVER wh AS h1
  FROM typed
  WINDOW wa AS (PARTITION BY away_team ORDER BY game_date, game_id, ingest_seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         wh AS (PARTITION BY home_team ORDER BY game_date, game_id, ingest_seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT ingest_seq, game_id, game_date, away_team, home_team, CASE WHEN na >= 3 THEN ay END AS away_yrfi_rate, CASE WHEN na >= 3 THEN a1 END AS away_avg_1st, CASE WHEN nh >= 3 THEN hy END AS home_yrfi_rate, CASE WHEN nh >= 3 THEN h1 END AS home_avg_1st, yrfi FROM f WHERE na >= 3 AND nh >= 3

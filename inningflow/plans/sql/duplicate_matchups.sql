-- Matchup keys held by more than one stored row.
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
)
SELECT game_date, away_team, home_team, count(*)::BIGINT AS n_rows, count(DISTINCT game_id)::BIGINT AS n_games, count(DISTINCT game_id) > 1 AS is_doubleheader FROM typed GROUP BY ALL HAVING count(*) > 1

-- Each team's record against the spread over lines with final scores.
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
), scores AS (
  SELECT game_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(away_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS away_team, array_to_string(list_transform(regexp_extract_all(regexp_replace(home_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS home_team,
    away_record, away_score, home_record, home_score, TRUE AS has_game
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY game_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(away_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), array_to_string(list_transform(regexp_extract_all(regexp_replace(home_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') ORDER BY ingest_seq DESC) = 1
), lines AS (
  SELECT ingest_seq, game_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(home_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS home_team, array_to_string(list_transform(regexp_extract_all(regexp_replace(away_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS away_team, bookmaker_used, ml_away, ml_home, spread_away, spread_away_odds, spread_home, spread_home_odds, total, over_odds, under_odds
  FROM odds_lines
), ows AS (
  SELECT l.*, s.away_record, s.away_score, s.home_record, s.home_score, coalesce(s.has_game, FALSE) AS has_game
  FROM lines l LEFT JOIN scores s USING (game_date, away_team, home_team)
), r AS (
  SELECT home_team, away_team, home_score + CASE WHEN isnan(spread_home) THEN NULL ELSE spread_home END > away_score AS home_covers FROM ows
  WHERE away_score IS NOT NULL AND home_score IS NOT NULL AND CASE WHEN isnan(spread_home) THEN NULL ELSE spread_home END IS NOT NULL),
sides AS (SELECT home_team AS team, home_covers AS covers FROM r UNION ALL SELECT away_team, NOT home_covers FROM r)
SELECT team, count(*)::BIGINT AS n_games, count(*) FILTER (WHERE covers)::BIGINT AS n_covers, (count(*) FILTER (WHERE covers))::DOUBLE / count(*) AS cover_rate FROM sides GROUP BY team

-- Reliability of stored predictions per tenth of predicted probability.
WITH labels AS (
  SELECT game_date, regexp_replace(away_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS away_team, regexp_replace(home_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS home_team, yrfi AS label
  FROM boxscores
  QUALIFY row_number() OVER (PARTITION BY game_date, regexp_replace(away_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), regexp_replace(home_team, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') ORDER BY ingest_seq DESC) = 1
), graded AS (
  SELECT p.game_date, p.away_team, p.home_team, p.total, p.yrfi_prob,
    CASE WHEN p.yrfi_prob >= 0.8 THEN 5 WHEN p.yrfi_prob >= 0.6 THEN 4 WHEN p.yrfi_prob >= 0.4 THEN 3 WHEN p.yrfi_prob >= 0.2 THEN 2 ELSE 1 END AS tier,
    l.label,
    CASE WHEN l.label IS NULL OR p.game_date >= DATE '2026-07-01' THEN NULL
         ELSE coalesce((p.yrfi_prob >= 0.5 AND l.label = 1) OR (p.yrfi_prob < 0.5 AND l.label = 0), FALSE) END AS correct
  FROM yrfi_picks p LEFT JOIN labels l USING (game_date, away_team, home_team)
), e AS (SELECT yrfi_prob AS p, label AS y FROM graded WHERE correct IS NOT NULL AND yrfi_prob IS NOT NULL AND NOT isnan(yrfi_prob))
SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS bucket, CAST(least(floor(p * 10), 9) AS INTEGER) / 10.0 AS prob_low, count(*)::BIGINT AS n,
  avg(p) AS mean_prob, avg(y::DOUBLE) AS actual_rate, avg((p - y) * (p - y)) AS brier
FROM e GROUP BY 1

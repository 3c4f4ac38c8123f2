-- Per-class precision, recall, F1 and support at 0.5, with accuracy and averages.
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
), e AS (SELECT label AS y, CASE WHEN yrfi_prob >= 0.5 THEN 1 ELSE 0 END AS p FROM graded WHERE correct IS NOT NULL AND yrfi_prob IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp1, count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tp0,
  count(*) FILTER (WHERE p = 1)::DOUBLE AS pred1, count(*) FILTER (WHERE p = 0)::DOUBLE AS pred0,
  count(*) FILTER (WHERE y = 1)::DOUBLE AS act1, count(*) FILTER (WHERE y = 0)::DOUBLE AS act0 FROM e),
m AS (SELECT *, CASE WHEN pred0 > 0 THEN tp0 / pred0 ELSE 0 END AS pr0, CASE WHEN act0 > 0 THEN tp0 / act0 ELSE 0 END AS rc0,
  CASE WHEN pred1 > 0 THEN tp1 / pred1 ELSE 0 END AS pr1, CASE WHEN act1 > 0 THEN tp1 / act1 ELSE 0 END AS rc1, act0 + act1 AS n FROM c),
f AS (SELECT *, CASE WHEN pr0 + rc0 > 0 THEN 2 * pr0 * rc0 / (pr0 + rc0) ELSE 0 END AS f0, CASE WHEN pr1 + rc1 > 0 THEN 2 * pr1 * rc1 / (pr1 + rc1) ELSE 0 END AS f1,
  CASE WHEN act0 + act1 > 0 THEN (tp0 + tp1) / (act0 + act1) ELSE 0 END AS acc FROM m)
SELECT '0' AS label, pr0 AS precision, rc0 AS recall, f0 AS f1, act0::BIGINT AS support FROM f
UNION ALL SELECT '1', pr1, rc1, f1, act1::BIGINT FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (pr0 + pr1) / 2, (rc0 + rc1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (pr0 * act0 + pr1 * act1) / n ELSE 0 END, CASE WHEN n > 0 THEN (rc0 * act0 + rc1 * act1) / n ELSE 0 END, CASE WHEN n > 0 THEN (f0 * act0 + f1 * act1) / n ELSE 0 END, n::BIGINT FROM f

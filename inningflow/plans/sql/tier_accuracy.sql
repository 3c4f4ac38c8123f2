-- Graded hits and misses per tier through the selected day.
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
), c AS (SELECT tier, count(*) FILTER (WHERE correct) AS correct, count(*) FILTER (WHERE NOT correct) AS incorrect FROM graded WHERE game_date <= DATE '2026-06-30' GROUP BY tier),
t AS (SELECT CAST(range AS INTEGER) AS tier FROM range(1, 6))
SELECT t.tier, coalesce(c.correct, 0)::BIGINT AS correct, coalesce(c.incorrect, 0)::BIGINT AS incorrect, (coalesce(c.correct, 0) + coalesce(c.incorrect, 0))::BIGINT AS total,
  round_even(coalesce(c.correct, 0)::DOUBLE / greatest(coalesce(c.correct, 0) + coalesce(c.incorrect, 0), 1) * 100.0, 1) AS accuracy_pct
FROM t LEFT JOIN c USING (tier) ORDER BY tier

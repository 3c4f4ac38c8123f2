-- Running totals of the daily counts.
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
), daily AS (SELECT game_date, count(*) FILTER (WHERE correct)::BIGINT AS n_correct, count(*) FILTER (WHERE NOT correct)::BIGINT AS n_incorrect, count(*)::BIGINT AS n_total FROM graded GROUP BY game_date)
SELECT game_date, sum(n_correct) OVER w::BIGINT AS cum_correct, sum(n_incorrect) OVER w::BIGINT AS cum_incorrect, sum(n_total) OVER w::BIGINT AS cum_total FROM daily WINDOW w AS (ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

-- ROC AUC of stored predictions on graded rows (ties count one half).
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
), e AS (SELECT yrfi_prob AS s, label FROM graded WHERE correct IS NOT NULL AND yrfi_prob IS NOT NULL),
pos AS (SELECT s FROM e WHERE label = 1), neg AS (SELECT s FROM e WHERE label = 0),
pairs AS (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS w FROM pos p CROSS JOIN neg n)
SELECT (SELECT count(*) FROM pos)::BIGINT AS n_pos, (SELECT count(*) FROM neg)::BIGINT AS n_neg,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN (SELECT w FROM pairs) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc

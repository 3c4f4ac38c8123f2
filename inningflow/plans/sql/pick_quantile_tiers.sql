-- Stored predictions tiered by the exact quantiles of their own probabilities.
WITH q AS (SELECT quantile_cont(yrfi_prob, 0.25) AS q25, quantile_cont(yrfi_prob, 0.5) AS q50, quantile_cont(yrfi_prob, 0.75) AS q75, quantile_cont(yrfi_prob, 0.95) AS q95 FROM yrfi_picks WHERE yrfi_prob IS NOT NULL AND NOT isnan(yrfi_prob))
SELECT game_date, away_team, home_team, yrfi_prob,
  CASE WHEN yrfi_prob >= q95 THEN 5 WHEN yrfi_prob >= q75 THEN 4 WHEN yrfi_prob >= q50 THEN 3 WHEN yrfi_prob >= q25 THEN 2 ELSE 1 END AS quantile_tier
FROM yrfi_picks CROSS JOIN q

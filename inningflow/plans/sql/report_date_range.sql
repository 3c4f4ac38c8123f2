-- Prediction date range and the report's default date.
SELECT min(game_date) AS min_date, max(game_date) AS max_date, count(DISTINCT game_date)::BIGINT AS n_dates,
  coalesce(max(game_date) FILTER (WHERE game_date = DATE '2026-07-02'), max(game_date) FILTER (WHERE game_date = DATE '2026-07-01'), max(game_date)) AS default_date
FROM yrfi_picks

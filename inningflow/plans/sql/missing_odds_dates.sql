-- Season dates without any stored odds line.
SELECT CAST(d AS DATE) AS game_date FROM range(DATE '2026-03-26', DATE '2026-07-03', INTERVAL 1 DAY) t(d) WHERE CAST(d AS DATE) NOT IN (SELECT game_date FROM odds_lines WHERE game_date IS NOT NULL)

-- Last landed line per exact matchup key.
SELECT ingest_seq, game_date, home_team, away_team, bookmaker_used, ml_away, ml_home, spread_away, spread_away_odds, spread_home, spread_home_odds, total, over_odds, under_odds FROM odds_lines QUALIFY row_number() OVER (PARTITION BY game_date, home_team, away_team ORDER BY ingest_seq DESC) = 1

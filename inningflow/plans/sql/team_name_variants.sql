-- Every raw team name per stored table with its normalised form.
WITH n AS (
  SELECT 'boxscores' AS source, away_team AS raw FROM boxscores UNION ALL SELECT 'boxscores', home_team FROM boxscores
  UNION ALL SELECT 'odds_lines', away_team FROM odds_lines UNION ALL SELECT 'odds_lines', home_team FROM odds_lines
  UNION ALL SELECT 'yrfi_picks', away_team FROM yrfi_picks UNION ALL SELECT 'yrfi_picks', home_team FROM yrfi_picks)
SELECT source, raw, array_to_string(list_transform(regexp_extract_all(regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS normalised, count(*)::BIGINT AS n_rows FROM n WHERE raw IS NOT NULL GROUP BY source, raw

-- Rows per non-null stored label.
SELECT yrfi, count(*)::BIGINT AS n FROM boxscores WHERE yrfi IS NOT NULL GROUP BY yrfi ORDER BY n DESC, yrfi

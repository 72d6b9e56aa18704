-- The twenty series with the largest first-digit MAD.
WITH vals AS (SELECT symbol, 'close' AS measure, close AS v FROM (SELECT upper(trim(symbol)) AS symbol, date, close, volume FROM quote_landing WHERE date >= DATE '2000-01-01' AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE close > 0 AND isfinite(close) UNION ALL SELECT symbol, 'volume', volume FROM (SELECT upper(trim(symbol)) AS symbol, date, close, volume FROM quote_landing WHERE date >= DATE '2000-01-01' AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE volume > 0 AND isfinite(volume)),
gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2),
fd AS (SELECT symbol, measure, CAST(count(*) AS BIGINT) AS n, (abs(count(*) FILTER (WHERE d = 1) / count(*) - log10(1 + 1.0 / 1)) + abs(count(*) FILTER (WHERE d = 2) / count(*) - log10(1 + 1.0 / 2)) + abs(count(*) FILTER (WHERE d = 3) / count(*) - log10(1 + 1.0 / 3)) + abs(count(*) FILTER (WHERE d = 4) / count(*) - log10(1 + 1.0 / 4)) + abs(count(*) FILTER (WHERE d = 5) / count(*) - log10(1 + 1.0 / 5)) + abs(count(*) FILTER (WHERE d = 6) / count(*) - log10(1 + 1.0 / 6)) + abs(count(*) FILTER (WHERE d = 7) / count(*) - log10(1 + 1.0 / 7)) + abs(count(*) FILTER (WHERE d = 8) / count(*) - log10(1 + 1.0 / 8)) + abs(count(*) FILTER (WHERE d = 9) / count(*) - log10(1 + 1.0 / 9))) / 9 AS mad_1 FROM (SELECT *, CAST(substr(g, 1, 1) AS INT) AS d FROM gv) z GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mad_1 DESC, symbol || ' ' || measure) AS INT) AS rank, symbol || ' ' || measure AS label, n, mad_1 FROM fd
) r WHERE rank <= 20

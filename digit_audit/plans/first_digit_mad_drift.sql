-- Yearly first-digit MAD beside the previous year with data.
WITH vals AS (SELECT symbol, 'close' AS measure, yr, close AS v FROM (SELECT *, CAST(year(date) AS INT) AS yr FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c1 WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE close > 0 AND isfinite(close) UNION ALL SELECT symbol, 'volume', yr, volume FROM (SELECT *, CAST(year(date) AS INT) AS yr FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c1 WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE volume > 0 AND isfinite(volume)),
gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2),
fd AS (SELECT symbol, measure, yr, CAST(count(*) AS BIGINT) AS n, (abs(count(*) FILTER (WHERE d = 1) / count(*) - log10(1 + 1.0 / 1)) + abs(count(*) FILTER (WHERE d = 2) / count(*) - log10(1 + 1.0 / 2)) + abs(count(*) FILTER (WHERE d = 3) / count(*) - log10(1 + 1.0 / 3)) + abs(count(*) FILTER (WHERE d = 4) / count(*) - log10(1 + 1.0 / 4)) + abs(count(*) FILTER (WHERE d = 5) / count(*) - log10(1 + 1.0 / 5)) + abs(count(*) FILTER (WHERE d = 6) / count(*) - log10(1 + 1.0 / 6)) + abs(count(*) FILTER (WHERE d = 7) / count(*) - log10(1 + 1.0 / 7)) + abs(count(*) FILTER (WHERE d = 8) / count(*) - log10(1 + 1.0 / 8)) + abs(count(*) FILTER (WHERE d = 9) / count(*) - log10(1 + 1.0 / 9))) / 9 AS mad_1 FROM (SELECT *, CAST(substr(g, 1, 1) AS INT) AS d FROM gv) z GROUP BY ALL)
SELECT symbol, measure, yr AS year, mad_1,
       lag(yr) OVER w AS prev_year, lag(mad_1) OVER w AS prev_mad_1, mad_1 - lag(mad_1) OVER w AS change
FROM fd WINDOW w AS (PARTITION BY symbol, measure ORDER BY yr)

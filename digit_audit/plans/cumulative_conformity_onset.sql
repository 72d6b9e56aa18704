-- First year from which the cumulative first-digit MAD stays below 0.015.
WITH vals AS (SELECT symbol, 'close' AS measure, yr, close AS v FROM (SELECT *, CAST(year(date) AS INT) AS yr FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c1 WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE close > 0 AND isfinite(close) UNION ALL SELECT symbol, 'volume', yr, volume FROM (SELECT *, CAST(year(date) AS INT) AS yr FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c1 WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE volume > 0 AND isfinite(volume)),
gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2),
y AS (SELECT symbol, measure, yr, count(*) AS n, count(*) FILTER (WHERE substr(g, 1, 1) = '1') AS c1, count(*) FILTER (WHERE substr(g, 1, 1) = '2') AS c2, count(*) FILTER (WHERE substr(g, 1, 1) = '3') AS c3, count(*) FILTER (WHERE substr(g, 1, 1) = '4') AS c4, count(*) FILTER (WHERE substr(g, 1, 1) = '5') AS c5, count(*) FILTER (WHERE substr(g, 1, 1) = '6') AS c6, count(*) FILTER (WHERE substr(g, 1, 1) = '7') AS c7, count(*) FILTER (WHERE substr(g, 1, 1) = '8') AS c8, count(*) FILTER (WHERE substr(g, 1, 1) = '9') AS c9 FROM gv GROUP BY ALL),
cum AS (SELECT symbol, measure, yr, sum(n) OVER w AS cn, sum(c1) OVER w AS cc1, sum(c2) OVER w AS cc2, sum(c3) OVER w AS cc3, sum(c4) OVER w AS cc4, sum(c5) OVER w AS cc5, sum(c6) OVER w AS cc6, sum(c7) OVER w AS cc7, sum(c8) OVER w AS cc8, sum(c9) OVER w AS cc9
        FROM y WINDOW w AS (PARTITION BY symbol, measure ORDER BY yr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT symbol, measure, yr, (abs(cc1 / cn - log10(1 + 1.0 / 1)) + abs(cc2 / cn - log10(1 + 1.0 / 2)) + abs(cc3 / cn - log10(1 + 1.0 / 3)) + abs(cc4 / cn - log10(1 + 1.0 / 4)) + abs(cc5 / cn - log10(1 + 1.0 / 5)) + abs(cc6 / cn - log10(1 + 1.0 / 6)) + abs(cc7 / cn - log10(1 + 1.0 / 7)) + abs(cc8 / cn - log10(1 + 1.0 / 8)) + abs(cc9 / cn - log10(1 + 1.0 / 9))) / 9 AS cm FROM cum),
f AS (SELECT *, max(cm) OVER (PARTITION BY symbol, measure ORDER BY yr ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later FROM m)
SELECT symbol, measure, CAST(min(yr) AS INT) AS first_year, CAST(max(yr) AS INT) AS last_year,
       CAST(min(yr) FILTER (WHERE later < 0.015) AS INT) AS onset_year, arg_max(cm, yr) AS final_mad
FROM f GROUP BY symbol, measure

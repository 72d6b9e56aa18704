-- Where every value of a quote series goes before testing.
WITH rows AS (SELECT upper(trim(symbol)) AS symbol, (close IS NOT NULL AND NOT isnan(close) AND close > 0) AS row_ok, close, volume FROM quote_landing WHERE date >= DATE '2000-01-01'),
long AS (SELECT symbol, 'close' AS measure, coalesce(row_ok, FALSE) AS row_ok, close AS v FROM rows
         UNION ALL SELECT symbol, 'volume', coalesce(row_ok, FALSE), volume FROM rows),
k AS (SELECT *, (row_ok AND v IS NOT NULL AND NOT isnan(v) AND v > 0 AND isfinite(v)) AS kept FROM long),
gk AS (SELECT *, CASE WHEN kept THEN rpad(m, greatest(length(m), e + 1)::INT, '0') END AS g FROM (
         SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e
         FROM (SELECT *, CASE WHEN kept THEN printf('%.14e', v) END AS s FROM k) a) b)
SELECT symbol || ' ' || measure AS label, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT row_ok) AS n_row_dropped,
  count(*) FILTER (WHERE row_ok AND v IS NULL) AS n_null,
  count(*) FILTER (WHERE row_ok AND isnan(v)) AS n_nan,
  count(*) FILTER (WHERE row_ok AND v IS NOT NULL AND NOT isnan(v) AND (v <= 0 OR NOT isfinite(v))) AS n_nonpositive,
  count(*) FILTER (WHERE kept) AS n_kept,
  count(*) FILTER (WHERE kept AND length(g) = 1) AS n_short2,
  count(*) FILTER (WHERE kept AND length(g) < 3) AS n_short3,
  count(*) FILTER (WHERE kept AND (length(g) > 10 OR CAST(g AS HUGEINT) > 2147483647)) AS n_radix_lost
FROM gk GROUP BY symbol, measure

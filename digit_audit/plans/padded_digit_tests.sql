-- Zero-filled two- and three-digit tests per quote series.
WITH vals AS (SELECT symbol, 'close' AS measure, close AS v FROM (SELECT upper(trim(symbol)) AS symbol, date, close, volume FROM quote_landing WHERE date >= DATE '2000-01-01' AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE close > 0 AND isfinite(close) UNION ALL SELECT symbol, 'volume', volume FROM (SELECT upper(trim(symbol)) AS symbol, date, close, volume FROM quote_landing WHERE date >= DATE '2000-01-01' AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE volume > 0 AND isfinite(volume)),
gv AS (SELECT * REPLACE (rpad(g, greatest(length(g), 3)::INT, '0') AS g) FROM (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2) p0),
cells AS (
  SELECT symbol, measure, 'd12' AS dimension, CASE WHEN length(g) >= 2 THEN CAST(substr(g, 1, 2) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'd123' AS dimension, CASE WHEN length(g) >= 3 THEN CAST(substr(g, 1, 3) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'd2' AS dimension, CASE WHEN length(g) >= 2 THEN CAST(substr(g, 2, 1) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'd3' AS dimension, CASE WHEN length(g) >= 3 THEN CAST(substr(g, 3, 1) AS INT) END AS bin FROM gv
),
counts AS (SELECT symbol, measure, dimension, bin, count(*) AS o FROM cells WHERE bin IS NOT NULL GROUP BY ALL),
ser AS (SELECT DISTINCT symbol, measure FROM gv),
dom AS (
  SELECT 'd1' AS dimension, b AS bin, log10(1 + 1.0 / b) AS p FROM range(1, 10) t(b)
  UNION ALL SELECT 'd12', b, log10(1 + 1.0 / b) FROM range(10, 100) t(b)
  UNION ALL SELECT 'd123', b, log10(1 + 1.0 / b) FROM range(100, 1000) t(b)
  UNION ALL SELECT 'd2', d, (SELECT sum(log10(1 + 1.0 / (10 * a + d))) FROM range(1, 10) s(a)) FROM range(0, 10) u(d)
  UNION ALL SELECT 'd3', d, (SELECT sum(log10(1 + 1.0 / (10 * a + d))) FROM range(10, 100) s(a)) FROM range(0, 10) u(d)
  UNION ALL SELECT 'oct1', b, ln(1 + 1.0 / b) / ln(8) FROM range(1, 8) t(b)
  UNION ALL SELECT 'hex1', b, ln(1 + 1.0 / b) / ln(16) FROM range(1, 16) t(b)
),
dense AS (
  SELECT s.symbol, s.measure, d.dimension, d.bin, d.p, coalesce(c.o, 0) AS o
  FROM ser s CROSS JOIN dom d
  LEFT JOIN counts c ON c.symbol IS NOT DISTINCT FROM s.symbol AND c.measure IS NOT DISTINCT FROM s.measure AND c.dimension = d.dimension AND c.bin = d.bin
  WHERE d.dimension IN ('d12', 'd123', 'd2', 'd3')
),
dn AS (SELECT symbol, measure, dimension, sum(o) AS n FROM dense GROUP BY ALL),
stats0 AS (
  SELECT d.symbol, d.measure, d.dimension, CAST(n.n AS BIGINT) AS n, CAST(count(*) FILTER (WHERE d.p > 0) AS INT) AS k,
         sum(CASE WHEN d.p > 0 THEN (d.o - n.n * d.p) * (d.o - n.n * d.p) / (n.n * d.p) END) AS chi,
         avg(abs(d.o / n.n - d.p)) AS mad0
  FROM dense d JOIN dn n ON d.symbol IS NOT DISTINCT FROM n.symbol AND d.measure IS NOT DISTINCT FROM n.measure AND d.dimension = n.dimension
  GROUP BY ALL
),
stats AS (
  SELECT symbol, measure, dimension, n, k, k - 1 AS df,
         CASE WHEN n > 0 THEN chi END AS chi_stat,
         CASE WHEN n > 0 THEN mad0 END AS mad
  FROM stats0
)
SELECT symbol || ' ' || measure AS label, dimension, n, k, df, chi_stat, (CASE WHEN chi_stat IS NULL THEN NULL WHEN chi_stat = 0 THEN 1.0 WHEN chi_stat > df + 40 * sqrt(2.0 * df) + 200 THEN 0.0 ELSE greatest(0.0, 1 - (SELECT sum(exp((df / 2.0 + j) * ln(chi_stat / 2.0) - chi_stat / 2.0 - lgamma(df / 2.0 + j + 1))) FROM range(0, 3000) r(j))) END) AS p_value, mad FROM stats

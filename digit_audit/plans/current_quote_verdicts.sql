-- Grades and verdicts of current bars.
WITH vals AS (SELECT symbol, 'close' AS measure, close AS v FROM (SELECT * FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c1 WHERE date >= DATE '2000-01-01' AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE close > 0 AND isfinite(close) UNION ALL SELECT symbol, 'volume', volume FROM (SELECT * FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c1 WHERE date >= DATE '2000-01-01' AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q WHERE volume > 0 AND isfinite(volume)),
gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2),
cells AS (
  SELECT symbol, measure, 'd1' AS dimension, CAST(substr(g, 1, 1) AS INT) AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'd12' AS dimension, CASE WHEN length(g) >= 2 THEN CAST(substr(g, 1, 2) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'd123' AS dimension, CASE WHEN length(g) >= 3 THEN CAST(substr(g, 1, 3) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'd2' AS dimension, CASE WHEN length(g) >= 2 THEN CAST(substr(g, 2, 1) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'd3' AS dimension, CASE WHEN length(g) >= 3 THEN CAST(substr(g, 3, 1) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'oct1' AS dimension, CASE WHEN length(g) <= 10 AND CAST(g AS BIGINT) <= 2147483647 THEN CAST(substr(to_base(CAST(g AS BIGINT), 8), 1, 1) AS INT) END AS bin FROM gv
  UNION ALL SELECT symbol, measure, 'hex1' AS dimension, CASE WHEN length(g) <= 10 AND CAST(g AS BIGINT) <= 2147483647 THEN strpos('123456789abcdef', substr(lower(to_base(CAST(g AS BIGINT), 16)), 1, 1)) END AS bin FROM gv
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
  WHERE d.dimension IN ('d1', 'd12', 'd123', 'd2', 'd3', 'oct1', 'hex1')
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
),
wide AS (
  SELECT symbol, measure, max(CASE WHEN dimension = 'd1' THEN n END) AS n,
    max(CASE WHEN dimension = 'd1' THEN mad END) AS m_d1,
    max(CASE WHEN dimension = 'd12' THEN mad END) AS m_d12,
    max(CASE WHEN dimension = 'd123' THEN mad END) AS m_d123,
    max(CASE WHEN dimension = 'd2' THEN mad END) AS m_d2,
    max(CASE WHEN dimension = 'd3' THEN mad END) AS m_d3,
    max(CASE WHEN dimension = 'oct1' THEN mad END) AS m_oct1,
    max(CASE WHEN dimension = 'hex1' THEN mad END) AS m_hex1
  FROM stats GROUP BY ALL
),
graded AS (SELECT symbol, measure, n, m_d1 AS mad_1, (CASE WHEN m_d1 IS NULL THEN NULL WHEN m_d1 < 0.007 THEN 'Close conformity (highly natural)' WHEN m_d1 < 0.015 THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS d1, (CASE WHEN m_d12 IS NULL THEN NULL WHEN m_d12 < 0.007 THEN 'Close conformity (highly natural)' WHEN m_d12 < 0.015 THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS d12, (CASE WHEN m_d123 IS NULL THEN NULL WHEN m_d123 < 0.007 THEN 'Close conformity (highly natural)' WHEN m_d123 < 0.015 THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS d123, (CASE WHEN m_d2 IS NULL THEN NULL WHEN m_d2 < 0.007 THEN 'Close conformity (highly natural)' WHEN m_d2 < 0.015 THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS d2, (CASE WHEN m_d3 IS NULL THEN NULL WHEN m_d3 < 0.007 THEN 'Close conformity (highly natural)' WHEN m_d3 < 0.015 THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS d3, (CASE WHEN m_oct1 IS NULL THEN NULL WHEN m_oct1 < 0.007 THEN 'Close conformity (highly natural)' WHEN m_oct1 < 0.015 THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS oct1, (CASE WHEN m_hex1 IS NULL THEN NULL WHEN m_hex1 < 0.007 THEN 'Close conformity (highly natural)' WHEN m_hex1 < 0.015 THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS hex1 FROM wide),
verdicts AS (SELECT *, (CASE WHEN (d1 = 'Close conformity (highly natural)' AND d12 = 'Close conformity (highly natural)' AND d123 = 'Close conformity (highly natural)' AND d2 = 'Close conformity (highly natural)' AND d3 = 'Close conformity (highly natural)' AND oct1 = 'Close conformity (highly natural)' AND hex1 = 'Close conformity (highly natural)') IS NULL THEN NULL WHEN (d1 = 'Close conformity (highly natural)' AND d12 = 'Close conformity (highly natural)' AND d123 = 'Close conformity (highly natural)' AND d2 = 'Close conformity (highly natural)' AND d3 = 'Close conformity (highly natural)' AND oct1 = 'Close conformity (highly natural)' AND hex1 = 'Close conformity (highly natural)') THEN 'Close conformity (highly natural)' WHEN (d1 = 'Nonconformity (unnatural)' AND (CAST(oct1 = 'Nonconformity (unnatural)' AS INT) + CAST(hex1 = 'Nonconformity (unnatural)' AS INT)) = 2) IS NULL THEN NULL WHEN (d1 = 'Nonconformity (unnatural)' AND (CAST(oct1 = 'Nonconformity (unnatural)' AS INT) + CAST(hex1 = 'Nonconformity (unnatural)' AS INT)) = 2) THEN 'Severe nonconformity (severely unnatural)' WHEN (NOT (d1 = 'Nonconformity (unnatural)') AND (CAST(oct1 = 'Nonconformity (unnatural)' AS INT) + CAST(hex1 = 'Nonconformity (unnatural)' AS INT)) < 2 AND (CAST(d12 = 'Nonconformity (unnatural)' AS INT) + CAST(d2 = 'Nonconformity (unnatural)' AS INT) + CAST(d3 = 'Nonconformity (unnatural)' AS INT) + CAST(d123 = 'Nonconformity (unnatural)' AS INT)) < 3) IS NULL THEN NULL WHEN (NOT (d1 = 'Nonconformity (unnatural)') AND (CAST(oct1 = 'Nonconformity (unnatural)' AS INT) + CAST(hex1 = 'Nonconformity (unnatural)' AS INT)) < 2 AND (CAST(d12 = 'Nonconformity (unnatural)' AS INT) + CAST(d2 = 'Nonconformity (unnatural)' AS INT) + CAST(d3 = 'Nonconformity (unnatural)' AS INT) + CAST(d123 = 'Nonconformity (unnatural)' AS INT)) < 3) THEN 'Acceptable (natural)' ELSE 'Nonconformity (unnatural)' END) AS final_grade FROM graded)
SELECT symbol || ' ' || measure AS label, n, d1, d12, d123, d2, d3, oct1, hex1, final_grade FROM verdicts

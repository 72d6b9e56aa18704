-- Kept rows per run and symbol, run totals and a grand total.
WITH k AS (SELECT run_name, symbol, count(*) AS n FROM (SELECT r.run_name, q.date, q.open, q.high, q.low, q.close, q.volume, q.symbol
  FROM (SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, volume FROM quote_landing WHERE date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q
  JOIN (SELECT run_name, upper(trim(symbol)) AS symbol, min(start_date) AS start_date FROM audit_requests GROUP BY run_name, upper(trim(symbol))) r ON r.symbol = q.symbol AND q.date >= r.start_date) i GROUP BY ALL)
SELECT run_name, symbol, CAST(n AS BIGINT) AS n_rows FROM k
UNION ALL
SELECT r.run_name, NULL, CAST(coalesce(sum(k.n), 0) AS BIGINT) FROM (SELECT DISTINCT run_name FROM audit_requests) r LEFT JOIN k USING (run_name) GROUP BY r.run_name
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(n), 0) AS BIGINT) FROM k

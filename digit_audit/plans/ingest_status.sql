-- Per run and requested symbol: loaded or missing, and rows kept.
WITH k AS (SELECT run_name, symbol, count(*) AS n FROM (SELECT r.run_name, q.date, q.open, q.high, q.low, q.close, q.volume, q.symbol
  FROM (SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, volume FROM quote_landing WHERE date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q
  JOIN (SELECT run_name, upper(trim(symbol)) AS symbol, min(start_date) AS start_date FROM audit_requests GROUP BY run_name, upper(trim(symbol))) r ON r.symbol = q.symbol AND q.date >= r.start_date) i GROUP BY ALL),
known AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM quote_landing)
SELECT r.run_name, r.symbol, CAST(coalesce(k.n, 0) AS BIGINT) AS n_rows,
       CASE WHEN known.symbol IS NOT NULL THEN 'ok' ELSE 'missing' END AS status
FROM (SELECT run_name, upper(trim(symbol)) AS symbol, min(start_date) AS start_date FROM audit_requests GROUP BY run_name, upper(trim(symbol))) r LEFT JOIN k USING (run_name, symbol) LEFT JOIN known ON known.symbol = r.symbol

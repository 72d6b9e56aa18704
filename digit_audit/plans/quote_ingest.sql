-- Each run's requested quotes from their start dates.
SELECT run_name, date, open, high, low, close, volume, symbol FROM (SELECT r.run_name, q.date, q.open, q.high, q.low, q.close, q.volume, q.symbol
  FROM (SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, volume FROM quote_landing WHERE date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0) q
  JOIN (SELECT run_name, upper(trim(symbol)) AS symbol, min(start_date) AS start_date FROM audit_requests GROUP BY run_name, upper(trim(symbol))) r ON r.symbol = q.symbol AND q.date >= r.start_date) i

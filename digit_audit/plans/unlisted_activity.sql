-- Trades and bars whose symbol has no active listing that day.
WITH rows AS (
  SELECT 'trade' AS source, symbol, CAST(trade_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM trade_prints
  UNION ALL SELECT 'quote', upper(trim(symbol)), date FROM quote_landing WHERE date IS NOT NULL)
SELECT source, symbol, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day
FROM rows r WHERE NOT EXISTS (
  SELECT 1 FROM listings l WHERE l.symbol = r.symbol AND l.listed_on <= r.day AND (l.delisted_on IS NULL OR r.day <= l.delisted_on))
GROUP BY source, symbol

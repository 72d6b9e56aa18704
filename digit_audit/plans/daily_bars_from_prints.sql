-- Daily OHLCV bars from distinct trade reports.
SELECT symbol, date, open, high, low, close, volume, CAST(n_trades AS BIGINT) AS n_trades FROM (SELECT symbol, CAST(trade_ts AT TIME ZONE 'UTC' AS DATE) AS date,
    arg_min(price, (trade_ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (trade_ts, trade_id)) AS close, CAST(sum(size) AS DOUBLE) AS volume, count(*) AS n_trades
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) AS rn FROM trade_prints) t0 WHERE rn = 1) t WHERE price > 0 AND isfinite(price) AND size IS NOT NULL AND size > 0
  GROUP BY symbol, CAST(trade_ts AT TIME ZONE 'UTC' AS DATE)) b

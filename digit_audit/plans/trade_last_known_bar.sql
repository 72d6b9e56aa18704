-- Every trade with the last bar known before it.
WITH trades AS (SELECT trade_id, any_value(symbol) AS symbol, any_value(trade_ts) AS trade_ts, first(price) AS price FROM trade_prints GROUP BY trade_id),
bars AS (
  SELECT upper(trim(symbol)) AS s, date, close, source_file, ingested_at
  FROM quote_landing WHERE date IS NOT NULL AND close > 0 AND isfinite(close)
),
last AS (
  SELECT t.trade_id, b.date, b.close,
         row_number() OVER (PARTITION BY t.trade_id ORDER BY b.date DESC, b.ingested_at DESC, b.source_file DESC, b.close DESC) AS rn
  FROM trades t JOIN bars b ON b.s = t.symbol AND b.date < CAST(t.trade_ts AS DATE) AND b.ingested_at <= t.trade_ts
)
SELECT t.trade_id, t.symbol, t.trade_ts, t.price, l.date AS bar_date, l.close AS last_close,
       CASE WHEN t.price > 0 AND isfinite(t.price) THEN t.price / l.close END AS price_ratio
FROM trades t LEFT JOIN last l ON l.trade_id = t.trade_id AND l.rn = 1

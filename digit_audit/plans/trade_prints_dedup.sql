-- One row per trade id.
SELECT trade_id, symbol, venue_code, trade_ts, price, size, conditions, ingested_at FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) AS rn FROM trade_prints) t0 WHERE rn = 1) t

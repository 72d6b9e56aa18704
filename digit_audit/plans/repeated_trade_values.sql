-- Values that make up at least 1% of a symbol's distinct trades.
WITH trades AS (SELECT trade_id, any_value(symbol) AS symbol, first(price) AS price, first(size) AS size FROM trade_prints GROUP BY trade_id),
vals AS (
  SELECT symbol, 'price' AS measure, price AS v FROM trades WHERE price > 0 AND isfinite(price)
  UNION ALL SELECT symbol, 'size', CAST(size AS DOUBLE) FROM trades WHERE size > 0
),
counts AS (SELECT symbol, measure, CAST(printf('%.14e', v) AS DOUBLE) AS value, count(*) AS observed FROM vals GROUP BY ALL),
totals AS (SELECT *, CAST(sum(observed) OVER (PARTITION BY symbol, measure) AS BIGINT) AS n FROM counts)
SELECT symbol, measure, value, observed, n, observed / n AS share FROM totals WHERE 100 * observed >= n

-- Kolmogorov-Smirnov distance of the mantissas of distinct trades' prices and sizes.
WITH trades AS (SELECT trade_id, any_value(symbol) AS symbol, first(price) AS price, first(size) AS size FROM trade_prints GROUP BY trade_id),
vals AS (
  SELECT symbol, 'price' AS measure, price AS v FROM trades WHERE price > 0 AND isfinite(price)
  UNION ALL SELECT symbol, 'size', CAST(size AS DOUBLE) FROM trades WHERE size > 0
),
m AS (SELECT symbol, measure, log10(CAST(substr(printf('%.14e', v), 1, 16) AS DOUBLE)) AS x FROM vals),
r AS (
  SELECT symbol, measure, x, count(*) OVER (PARTITION BY symbol, measure) AS n,
         rank() OVER (PARTITION BY symbol, measure ORDER BY x) - 1 AS below,
         count(*) OVER (PARTITION BY symbol, measure ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS up_to
  FROM m
),
d AS (SELECT symbol, measure, max(n) AS n, max(greatest(abs(up_to / n - x), abs(below / n - x))) AS distance FROM r GROUP BY ALL),
p AS (
  SELECT *, CASE WHEN n * distance * distance < 0.02 THEN 1.0
    ELSE least(1.0, (SELECT sum(CASE WHEN j % 2 = 1 THEN 2 ELSE -2 END * exp(-2.0 * j * j * n * distance * distance)) FROM range(1, 60) t(j))) END AS p_value
  FROM d
)
SELECT symbol, measure, n, distance, CASE WHEN p_value < 1e-300 THEN 0 ELSE p_value END AS p_value FROM p

-- Daily OHLCV stand-in bars from orders.
SELECT CAST(o_orderdate AS DATE) AS date,
       arg_min_null(o_totalprice, (o_orderkey, o_totalprice)) AS open, max(o_totalprice) AS high, min(o_totalprice) AS low,
       arg_max_null(o_totalprice, (o_orderkey, o_totalprice)) AS close, CAST(sum(o_custkey) AS DOUBLE) AS volume, o_orderpriority AS symbol
FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY o_orderpriority, CAST(o_orderdate AS DATE)

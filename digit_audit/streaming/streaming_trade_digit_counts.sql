-- First-digit counts of distinct trade prices per symbol, all nine bins.
WITH vals AS (SELECT symbol, price AS v FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) AS rn FROM trade_prints) t0 WHERE rn = 1) t WHERE price > 0 AND isfinite(price)),
gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2),
c AS (SELECT symbol, CAST(substr(g, 1, 1) AS INT) AS bin, count(*) AS o FROM gv GROUP BY ALL),
s AS (SELECT symbol, sum(o) AS n FROM c GROUP BY symbol)
SELECT s.symbol, CAST(b.bin AS INT) AS bin, CAST(coalesce(c.o, 0) AS BIGINT) AS observed, CAST(s.n AS BIGINT) AS n
FROM s CROSS JOIN range(1, 10) b(bin) LEFT JOIN c ON c.symbol = s.symbol AND c.bin = b.bin

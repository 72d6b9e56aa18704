-- Digit string and digit fields of every positive trade price.
WITH gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(price AS DOUBLE)) AS s FROM (SELECT trade_id, price FROM trade_prints WHERE price > 0 AND isfinite(price))) x1) x2)
SELECT trade_id, price, g AS digits, CAST(substr(g, 1, 1) AS INT) AS d1, CASE WHEN length(g) >= 2 THEN CAST(substr(g, 1, 2) AS INT) END AS d12, CASE WHEN length(g) >= 3 THEN CAST(substr(g, 1, 3) AS INT) END AS d123, CASE WHEN length(g) >= 2 THEN CAST(substr(g, 2, 1) AS INT) END AS d2, CASE WHEN length(g) >= 3 THEN CAST(substr(g, 3, 1) AS INT) END AS d3,
       CASE WHEN length(g) <= 10 AND CAST(g AS BIGINT) <= 2147483647 THEN substr(to_base(CAST(g AS BIGINT), 8), 1, 1) END AS oct1,
       CASE WHEN length(g) <= 10 AND CAST(g AS BIGINT) <= 2147483647 THEN substr(lower(to_base(CAST(g AS BIGINT), 16)), 1, 1) END AS hex1
FROM gv

-- First-digit conformity of distinct trade prices per sale-condition code.
WITH codes AS (SELECT price, CASE WHEN len(conditions) > 0 THEN list_distinct(conditions) ELSE ['none'] END AS cs
               FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) AS rn FROM trade_prints) t0 WHERE rn = 1) t WHERE price > 0 AND isfinite(price)),
vals AS (SELECT unnest(cs) AS condition, price AS v FROM codes),
gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2),
fd AS (SELECT condition, CAST(count(*) AS BIGINT) AS n, (abs(count(*) FILTER (WHERE d = 1) / count(*) - log10(1 + 1.0 / 1)) + abs(count(*) FILTER (WHERE d = 2) / count(*) - log10(1 + 1.0 / 2)) + abs(count(*) FILTER (WHERE d = 3) / count(*) - log10(1 + 1.0 / 3)) + abs(count(*) FILTER (WHERE d = 4) / count(*) - log10(1 + 1.0 / 4)) + abs(count(*) FILTER (WHERE d = 5) / count(*) - log10(1 + 1.0 / 5)) + abs(count(*) FILTER (WHERE d = 6) / count(*) - log10(1 + 1.0 / 6)) + abs(count(*) FILTER (WHERE d = 7) / count(*) - log10(1 + 1.0 / 7)) + abs(count(*) FILTER (WHERE d = 8) / count(*) - log10(1 + 1.0 / 8)) + abs(count(*) FILTER (WHERE d = 9) / count(*) - log10(1 + 1.0 / 9))) / 9 AS mad_1 FROM (SELECT *, CAST(substr(g, 1, 1) AS INT) AS d FROM gv) z GROUP BY ALL)
SELECT condition, n, mad_1, (CASE WHEN mad_1 IS NULL THEN NULL WHEN mad_1 < 0.006 THEN 'Conforms to Benford' WHEN mad_1 < 0.012 THEN 'Slight deviation' WHEN mad_1 < 0.015 THEN 'Marginal deviation' ELSE 'Significant deviation' END) AS level FROM fd

-- Late landed bars per symbol.
WITH r AS (SELECT upper(trim(symbol)) AS symbol, CAST(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) - date AS INT) AS delay FROM quote_landing WHERE date IS NOT NULL)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3) AS n_late, CAST(max(delay) AS INT) AS max_delay_days
FROM r GROUP BY symbol HAVING count(*) FILTER (WHERE delay > 3) > 0

-- Trade prices that end in .00 or .50 per venue and month, by exact decimals.
WITH prints AS (
  SELECT venue_code, CAST(date_trunc('month', CAST(trade_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         CAST(printf('%.14e', price) AS DECIMAL(38, 16)) AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) AS rn FROM trade_prints) t
  WHERE rn = 1 AND venue_code IS NOT NULL AND price > 0 AND isfinite(price)
),
counts AS (
  SELECT venue_code, month, count(*) AS n, count(*) FILTER (WHERE p = round(p, 2)) AS n_cents,
         count(*) FILTER (WHERE p = floor(p)) AS n_00, count(*) FILTER (WHERE p - floor(p) = 0.5) AS n_50
  FROM prints GROUP BY ALL
)
SELECT *, CASE WHEN n_cents > 0 THEN (n_00 + n_50) / n_cents END AS share, CAST(0.02 AS DOUBLE) AS expected_share FROM counts

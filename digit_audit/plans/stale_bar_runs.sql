-- Runs of current bars repeating the previous close with zero volume.
WITH b AS (SELECT symbol, date, close, volume FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c),
f AS (SELECT *, coalesce(volume = 0 AND close = lag(close) OVER (PARTITION BY symbol ORDER BY date), FALSE) AS stale FROM b),
r AS (SELECT *, sum(CASE WHEN stale THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars, any_value(close) AS close
FROM r WHERE stale GROUP BY symbol, run HAVING count(*) >= 2

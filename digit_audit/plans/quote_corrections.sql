-- Bars delivered in more than one version.
WITH r AS (SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at FROM quote_landing WHERE date IS NOT NULL),
g AS (
  SELECT symbol, date, count(*) AS n_deliveries,
         count(DISTINCT (open, high, low, close, adjusted, volume)) AS n_versions
  FROM r GROUP BY symbol, date),
firsts AS (SELECT * FROM (SELECT symbol, date, close, volume, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at ASC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM r) a WHERE rn = 1),
finals AS (SELECT * FROM (SELECT symbol, date, close, volume, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM r) a WHERE rn = 1)
SELECT g.symbol, g.date, CAST(g.n_deliveries AS BIGINT) AS n_deliveries, CAST(g.n_versions AS BIGINT) AS n_versions,
       f.close AS first_close, l.close AS final_close, f.volume AS first_volume, l.volume AS final_volume
FROM g JOIN firsts f USING (symbol, date) JOIN finals l USING (symbol, date)
WHERE g.n_versions >= 2

-- Each current bar with the listing active for its symbol that day.
WITH attr AS (
  SELECT c.*, l.listing_id, l.exchange, l.sector,
         row_number() OVER (PARTITION BY c.symbol, c.date ORDER BY l.listed_on DESC NULLS LAST, l.listing_id DESC NULLS LAST) AS k
  FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c LEFT JOIN listings l
    ON l.symbol = c.symbol AND l.listed_on <= c.date AND (l.delisted_on IS NULL OR c.date <= l.delisted_on))
SELECT symbol, date, listing_id, exchange, sector FROM attr WHERE k = 1

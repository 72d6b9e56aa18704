-- Trading days per listing and year: all, without a bar, and without volume.
WITH bars AS (SELECT * FROM (
    SELECT upper(trim(symbol)) AS s, date, volume,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) WHERE rn = 1)
SELECT l.listing_id, l.symbol, CAST(year(c.trading_day) AS INT) AS year, count(*) AS n_days,
       count(*) FILTER (WHERE b.s IS NULL) AS n_missing, count(*) FILTER (WHERE b.volume = 0) AS n_halted
FROM listings l JOIN (SELECT DISTINCT trading_day FROM trading_calendar) c
  ON c.trading_day >= l.listed_on AND (l.delisted_on IS NULL OR c.trading_day <= l.delisted_on)
LEFT JOIN bars b ON b.s = l.symbol AND b.date = c.trading_day
GROUP BY ALL

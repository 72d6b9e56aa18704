-- Trades and bars dated inside the gap between two listings of a reused ticker.
WITH o AS (SELECT symbol, listed_on, delisted_on, lead(listed_on) OVER (PARTITION BY symbol ORDER BY listed_on, listing_id) AS nxt FROM listings),
gaps AS (SELECT symbol, CAST(delisted_on + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end
         FROM o WHERE delisted_on IS NOT NULL AND nxt IS NOT NULL),
rows AS (SELECT 'trade' AS source, symbol, CAST(trade_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM trade_prints
         UNION ALL SELECT 'quote', upper(trim(symbol)), date FROM quote_landing WHERE date IS NOT NULL)
SELECT r.source, r.symbol, g.gap_start, g.gap_end, count(*) AS n_rows, min(r.day) AS first_day, max(r.day) AS last_day
FROM rows r JOIN gaps g ON g.symbol = r.symbol AND r.day BETWEEN g.gap_start AND g.gap_end
WHERE g.gap_start <= g.gap_end
GROUP BY r.source, r.symbol, g.gap_start, g.gap_end

-- Newest delivery per normalized symbol and date.
SELECT symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at FROM (SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), date ORDER BY ingested_at DESC, source_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adjusted DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM quote_landing WHERE date IS NOT NULL) c0 WHERE rn = 1) c

-- Valid quotes as labelled close and volume values.
WITH q AS (SELECT upper(trim(symbol)) AS symbol, date, close, volume FROM quote_landing WHERE date >= DATE '2000-01-01' AND close IS NOT NULL AND NOT isnan(close) AND close > 0)
SELECT symbol || ' ' || measure AS label, symbol, measure, date, value FROM (
  SELECT symbol, 'close' AS measure, date, close AS value FROM q WHERE close > 0 AND isfinite(close)
  UNION ALL SELECT symbol, 'volume', date, volume FROM q WHERE volume > 0 AND isfinite(volume)) z

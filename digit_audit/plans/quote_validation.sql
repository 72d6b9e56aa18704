-- Every landed row with its routing reason.
WITH checked AS (
  SELECT *, CASE WHEN date IS NULL THEN 'missing_date'
                 WHEN NOT (close IS NOT NULL AND NOT isnan(close) AND close > 0) OR close IS NULL THEN 'bad_close'
                 WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'high_below_low' END AS r
  FROM quote_landing)
SELECT symbol, date, close, source_file, ingested_at,
       coalesce(r, CASE WHEN row_number() OVER (PARTITION BY symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at, r) = 1 THEN 'valid' ELSE 'repeat' END) AS reason
FROM checked

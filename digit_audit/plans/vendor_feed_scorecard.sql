-- Monthly counts of expected, missing, landed, rejected, repeated, late and corrected bars.
WITH rows AS (
  SELECT *, upper(trim(symbol)) AS s, date_trunc('month', coalesce(date, CAST(ingested_at AS DATE))) AS month,
         date IS NULL OR close IS NULL OR isnan(close) OR close <= 0 OR coalesce(high < low, false) AS bad
  FROM quote_landing
),
landed AS (SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE bad) AS n_rejected,
                  count(*) FILTER (WHERE date_diff('day', date, CAST(ingested_at AS DATE)) > 3) AS n_late FROM rows GROUP BY month),
repeats AS (SELECT month, sum(k - 1) AS n_repeats FROM (
  SELECT month, count(*) AS k FROM rows WHERE NOT bad
  GROUP BY month, symbol, date, open, high, low, close, adjusted, volume, source_file, ingested_at) GROUP BY month),
corrected AS (SELECT month, count(*) AS n_corrected FROM (
  SELECT month, s, date FROM (SELECT DISTINCT month, s, date, open, high, low, close, adjusted, volume FROM rows WHERE date IS NOT NULL)
  GROUP BY ALL HAVING count(*) > 1) GROUP BY month),
expected AS (
  SELECT date_trunc('month', c.trading_day) AS month, count(*) AS n_expected, count(*) FILTER (WHERE b.s IS NULL) AS n_missing
  FROM listings l JOIN (SELECT DISTINCT trading_day FROM trading_calendar) c
    ON c.trading_day >= l.listed_on AND (l.delisted_on IS NULL OR c.trading_day <= l.delisted_on)
  LEFT JOIN (SELECT DISTINCT s, date FROM rows WHERE date IS NOT NULL) b ON b.s = l.symbol AND b.date = c.trading_day
  GROUP BY 1),
months AS (SELECT month FROM landed UNION SELECT month FROM expected)
SELECT CAST(month AS DATE) AS month, coalesce(n_expected, 0) AS n_expected, coalesce(n_missing, 0) AS n_missing, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_rejected, 0) AS n_rejected, CAST(coalesce(n_repeats, 0) AS BIGINT) AS n_repeats, coalesce(n_late, 0) AS n_late, coalesce(n_corrected, 0) AS n_corrected
FROM months LEFT JOIN landed USING (month) LEFT JOIN repeats USING (month) LEFT JOIN corrected USING (month) LEFT JOIN expected USING (month)

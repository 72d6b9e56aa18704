-- Hourly first-digit counts per event type, all nine bins.
WITH vals AS (SELECT event_type, date_trunc('hour', ts) AS ws, value AS v FROM events WHERE ts IS NOT NULL AND value > 0 AND isfinite(value)),
gv AS (SELECT *, rpad(m, greatest(length(m), e + 1)::INT, '0') AS g FROM (SELECT *, rtrim(substr(s, 1, 1) || substr(s, 3, 14), '0') AS m, CAST(split_part(s, 'e', 2) AS INT) AS e FROM (SELECT *, printf('%.14e', CAST(v AS DOUBLE)) AS s FROM vals) x1) x2),
c AS (SELECT event_type, ws, CAST(substr(g, 1, 1) AS INT) AS bin, count(*) AS o FROM gv GROUP BY ALL),
w AS (SELECT DISTINCT event_type, ws FROM c)
SELECT w.event_type, w.ws AS window_start, CAST(b.bin AS INT) AS bin, CAST(coalesce(c.o, 0) AS BIGINT) AS observed
FROM w CROSS JOIN range(1, 10) b(bin)
LEFT JOIN c ON c.event_type IS NOT DISTINCT FROM w.event_type AND c.ws = w.ws AND c.bin = b.bin

-- 24 rows: label, count, peak flag and axis bound.
WITH hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
counts AS (
  SELECT CAST(((epoch_us("time") % 86400000000) + 86400000000) % 86400000000 // 3600000000 AS INTEGER) AS hour, count(*) AS n
  FROM quake_events WHERE "time" IS NOT NULL GROUP BY 1),
dist AS (
  SELECT hours.hour, CAST(coalesce(counts.n, 0) AS BIGINT) AS n_events
  FROM hours LEFT JOIN counts USING (hour))
SELECT hour, printf('%02d:00 - %02d:59', hour, hour) AS hour_label, n_events,
       n_events = max(n_events) OVER () AS is_peak,
       CAST(max(n_events) OVER () AS DOUBLE) + CAST(max(n_events) OVER () AS DOUBLE) / 10
         AS upper_bound
FROM dist

-- Largest hourly count and largest magnitude count, each plus a tenth.
WITH hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
counts AS (
  SELECT CAST(((epoch_us("time") % 86400000000) + 86400000000) % 86400000000 // 3600000000 AS INTEGER) AS hour, count(*) AS n
  FROM quake_events WHERE "time" IS NOT NULL GROUP BY 1),
h AS (SELECT CAST(max(coalesce(counts.n, 0)) AS DOUBLE) AS m FROM hours LEFT JOIN counts USING (hour)),
k AS (SELECT CAST(max(n) AS DOUBLE) AS k FROM (
  SELECT count(*) AS n FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag)
  GROUP BY CASE WHEN mag = 0 THEN CAST(0.0 AS DOUBLE) ELSE mag END))
SELECT h.m + h.m / 10 AS hourly_bound, k.k + k.k / 10 AS magnitude_bound FROM h, k

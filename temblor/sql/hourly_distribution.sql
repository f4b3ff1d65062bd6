-- Rows per UTC hour of time, zero-filled to 24 rows.
WITH hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
counts AS (
  SELECT CAST(((epoch_us("time") % 86400000000) + 86400000000) % 86400000000 // 3600000000 AS INTEGER) AS hour, count(*) AS n
  FROM quake_events WHERE "time" IS NOT NULL GROUP BY 1)
SELECT hours.hour, CAST(coalesce(counts.n, 0) AS BIGINT) AS n_events
FROM hours LEFT JOIN counts USING (hour)

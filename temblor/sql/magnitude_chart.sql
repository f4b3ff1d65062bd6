-- Count per exact magnitude with peak flag and axis bound.
WITH dist AS (
  SELECT CASE WHEN mag = 0 THEN CAST(0.0 AS DOUBLE) ELSE mag END AS mag, count(*) AS n_events
  FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) GROUP BY 1)
SELECT mag, n_events, n_events = max(n_events) OVER () AS is_peak,
       CAST(max(n_events) OVER () AS DOUBLE) + CAST(max(n_events) OVER () AS DOUBLE) / 10
         AS upper_bound
FROM dist

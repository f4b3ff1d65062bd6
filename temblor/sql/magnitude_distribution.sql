-- Rows per exact real magnitude, -0.0 shown as 0.0.
SELECT CASE WHEN mag = 0 THEN CAST(0.0 AS DOUBLE) ELSE mag END AS mag, count(*) AS n_events
FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag) GROUP BY 1

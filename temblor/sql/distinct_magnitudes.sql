-- Distinct real magnitudes ascending with their position.
SELECT CAST(row_number() OVER (ORDER BY mag) AS INTEGER) AS pos, mag
FROM (SELECT DISTINCT CASE WHEN mag = 0 THEN CAST(0.0 AS DOUBLE) ELSE mag END AS mag
      FROM quake_events WHERE mag IS NOT NULL AND NOT isnan(mag))

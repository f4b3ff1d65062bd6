-- Stored rows per depth band [k * 10, (k + 1) * 10) km; null and NaN depths left out.
SELECT CAST(floor(radius / 10.0) AS BIGINT) * 10.0 AS band_start,
       (CAST(floor(radius / 10.0) AS BIGINT) + 1) * 10.0 AS band_end,
       count(*) AS n_events
FROM quake_events
WHERE radius IS NOT NULL AND NOT isnan(radius)
GROUP BY CAST(floor(radius / 10.0) AS BIGINT)

-- Stored rows per magnitude band [k * 0.5, (k + 1) * 0.5); null and NaN magnitudes left out.
SELECT CAST(floor(mag / 0.5) AS BIGINT) * 0.5 AS band_start,
       (CAST(floor(mag / 0.5) AS BIGINT) + 1) * 0.5 AS band_end,
       count(*) AS n_events
FROM quake_events
WHERE mag IS NOT NULL AND NOT isnan(mag)
GROUP BY CAST(floor(mag / 0.5) AS BIGINT)

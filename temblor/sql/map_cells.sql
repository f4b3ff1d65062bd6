-- Events per square map cell at seven zoom levels.
WITH placed AS (
  SELECT id, CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS x, latitude AS y,
         CASE WHEN NOT isnan(mag) THEN mag END AS mag, "time"
  FROM quake_events
  WHERE id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude))
SELECT zoom, CAST(floor(x / (32 / pow(2, zoom))) AS INTEGER) AS cell_x,
       CAST(floor(y / (32 / pow(2, zoom))) AS INTEGER) AS cell_y,
       count(DISTINCT id) AS n_events, max(mag) AS max_mag, max("time") AS latest_time
FROM placed, (SELECT CAST(range AS INTEGER) AS zoom FROM range(7))
GROUP BY ALL

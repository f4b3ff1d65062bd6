-- Catch-up request URL of every due window of April 2026 not loaded yet.
WITH due AS (
  SELECT to_timestamp(1775001600 + 300 * i) AS window_start,
         to_timestamp(1775001600 + 300 * i + 300) AS window_end
  FROM range(8640) AS t(i)),
loaded AS (
  SELECT DISTINCT window_start FROM fetch_attempts
  WHERE feed = 'window' AND state = 'success' AND window_start IS NOT NULL)
SELECT window_start,
  'https://quakes.example.net/fdsnws/event/1/query?format=geojson&starttime='
  || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
  || '&endtime=' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
  || '&minmagnitude=0' AS request_url
FROM due WHERE window_start NOT IN (SELECT window_start FROM loaded)

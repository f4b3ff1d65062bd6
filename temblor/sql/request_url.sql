-- Request URL of every window fetch attempt with both bounds.
SELECT attempt_id,
  'https://quakes.example.net/fdsnws/event/1/query?format=geojson&starttime='
  || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
  || '&endtime=' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
  || '&minmagnitude=0' AS request_url
FROM fetch_attempts
WHERE feed = 'window' AND window_start IS NOT NULL AND window_end IS NOT NULL

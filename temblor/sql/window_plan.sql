-- Due 5-minute windows of April 2026 (UTC) without a successful window fetch.
WITH due AS (
  SELECT to_timestamp(1775001600 + 300 * i) AS window_start,
         to_timestamp(1775001600 + 300 * i + 300) AS window_end
  FROM range(8640) AS t(i)),
loaded AS (
  SELECT DISTINCT window_start FROM fetch_attempts
  WHERE feed = 'window' AND state = 'success' AND window_start IS NOT NULL),
tries AS (
  SELECT window_start, count(*) AS n FROM fetch_attempts
  WHERE feed = 'window' AND window_start IS NOT NULL GROUP BY 1)
SELECT due.window_start, due.window_end, CAST(coalesce(tries.n, 0) AS BIGINT) AS n_attempts
FROM due LEFT JOIN tries USING (window_start)
WHERE due.window_start NOT IN (SELECT window_start FROM loaded)

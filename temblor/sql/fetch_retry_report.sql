-- Windows fetched more than once, with failures and the last attempt's state.
WITH w AS (SELECT * FROM fetch_attempts WHERE feed = 'window' AND window_start IS NOT NULL),
agg AS (
  SELECT window_start, count(*) AS n_attempts,
         count(*) FILTER (WHERE state = 'failed') AS n_failed
  FROM w GROUP BY 1 HAVING count(*) > 1),
last AS (
  SELECT window_start, state, row_number() OVER (
    PARTITION BY window_start
    ORDER BY try_number DESC NULLS LAST, started_at DESC NULLS LAST, attempt_id DESC) AS rn
  FROM w)
SELECT agg.window_start, agg.n_attempts, agg.n_failed, last.state AS final_state
FROM agg JOIN last ON agg.window_start = last.window_start AND last.rn = 1

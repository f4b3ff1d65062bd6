-- Rows and distinct ids per epoch-aligned 5-minute window of time.
WITH w AS (
  SELECT to_timestamp((epoch_us("time") - ((epoch_us("time") % 300000000) + 300000000) % 300000000)
                      / 1000000) AS window_start, id
  FROM quake_events WHERE "time" IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n_events, count(DISTINCT id) AS n_ids
FROM w GROUP BY window_start

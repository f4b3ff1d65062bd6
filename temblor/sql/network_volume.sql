-- Stored rows, exact distinct ids and share of the day's rows per network code and UTC date.
WITH per_net AS (
  SELECT event_date, net, count(*) AS n_rows, count(DISTINCT id) AS n_ids
  FROM quake_events
  WHERE event_date IS NOT NULL
  GROUP BY event_date, net)
SELECT event_date, net, n_rows, n_ids,
       n_rows / sum(n_rows) OVER (PARTITION BY event_date) AS day_share
FROM per_net

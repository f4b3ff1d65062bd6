-- Late events with the attempt of their window that got furthest, and what it lacked.
WITH rows AS @feed_union@,
latest AS (
  SELECT id, mag, "time", row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, doc_id DESC, feature_pos) AS rn
  FROM rows WHERE feed = 'daily' AND id NOT IN (SELECT id FROM rows WHERE feed = 'window')),
late AS (
  SELECT id, to_timestamp(CAST(floor("time" / 300000) * 300 AS BIGINT)) AS window_start
  FROM latest WHERE rn = 1 AND mag >= 0 AND "time" IS NOT NULL),
bad AS (SELECT doc_id FROM @feed_contract_check@ WHERE reason = 'bad_document'),
tries AS (
  SELECT CAST(window_start AS TIMESTAMPTZ) AS window_start, attempt_id, started_at,
         state = 'success' AS loaded,
         state = 'success' AND doc_id IN (SELECT doc_id FROM feed_documents)
           AND doc_id NOT IN (SELECT doc_id FROM bad) AS usable
  FROM fetch_attempts WHERE feed = 'window'),
summary AS (
  SELECT l.id, l.window_start, count(t.attempt_id) AS n, coalesce(bool_or(loaded), false) AS any_loaded,
         coalesce(bool_or(usable), false) AS any_usable,
         arg_max(attempt_id, (started_at, attempt_id)) AS last_try,
         arg_max(attempt_id, (started_at, attempt_id)) FILTER (WHERE loaded) AS last_loaded,
         arg_max(attempt_id, (started_at, attempt_id)) FILTER (WHERE usable) AS last_usable
  FROM late l LEFT JOIN tries t ON l.window_start = t.window_start GROUP BY ALL)
SELECT id, window_start,
       CASE WHEN n = 0 THEN 'not_requested' WHEN NOT any_loaded THEN 'not_loaded'
            WHEN NOT any_usable THEN 'unreadable' ELSE 'not_carried' END AS cause,
       CASE WHEN any_usable THEN last_usable WHEN any_loaded THEN last_loaded ELSE last_try END AS attempt_id
FROM summary

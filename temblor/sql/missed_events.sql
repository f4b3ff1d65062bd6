-- Ids of accepted features and messages that no stored row has, and where each was seen.
WITH seen AS (
  SELECT id, feed = 'window' AS in_window, feed = 'daily' AS in_daily, false AS on_topic
  FROM @feed_union@
  UNION ALL
  SELECT id, false, false, true FROM @typed_event_projection@)
SELECT id, bool_or(in_window) AS in_window, bool_or(in_daily) AS in_daily,
       bool_or(on_topic) AS on_topic
FROM seen
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM quake_events WHERE id IS NOT NULL)
GROUP BY id

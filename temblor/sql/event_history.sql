-- Revisions of each event in the table, on the topic and in the feeds.
WITH rejected AS (SELECT doc_id, feature_pos FROM @feed_contract_check@ WHERE feature_pos IS NOT NULL),
sent AS (
  SELECT id, updated, generated, mag, status FROM @json_decode@
  UNION ALL SELECT id, updated, generated, mag, status FROM @feature_flatten@ f
  ANTI JOIN rejected r ON f.doc_id = r.doc_id AND f.feature_pos = r.feature_pos),
versions AS (
  SELECT id, CAST(updated AS TIMESTAMPTZ) AS updated, CAST(generated AS TIMESTAMPTZ) AS generated, mag, status FROM quake_events
  UNION ALL
  SELECT id, to_timestamp((updated - updated % 1000) // 1000), to_timestamp((generated - generated % 1000) // 1000), mag, status FROM sent),
merged AS (
  SELECT id, updated AS valid_from, min(mag) AS mag, min(status) AS status, min(generated) AS first_generated
  FROM versions WHERE id IS NOT NULL AND updated IS NOT NULL GROUP BY id, updated)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS revision, valid_from, lead(valid_from) OVER w AS valid_to,
       mag, status, first_generated
FROM merged WINDOW w AS (PARTITION BY id ORDER BY valid_from)

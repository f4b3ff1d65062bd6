-- Fetched events without a message from two days before to five minutes after their fetch.
WITH rejected AS (SELECT doc_id, feature_pos FROM @feed_contract_check@ WHERE feature_pos IS NOT NULL),
fetched AS (
  SELECT DISTINCT f.doc_id, f.id, d.fetched_at FROM @feature_flatten@ f JOIN feed_documents d USING (doc_id)
  ANTI JOIN rejected r ON f.doc_id = r.doc_id AND f.feature_pos = r.feature_pos),
sent AS (SELECT j.id, m.published_at FROM @json_decode@ j JOIN quake_messages m USING (msg_offset) WHERE j.id IS NOT NULL)
SELECT doc_id, id, fetched_at, fetched_at + INTERVAL 5 MINUTE AS deadline
FROM fetched
WHERE fetched_at + INTERVAL 5 MINUTE < (SELECT max(published_at) FROM quake_messages)
  AND NOT EXISTS (SELECT 1 FROM sent WHERE sent.id = fetched.id
                  AND published_at BETWEEN fetched_at - INTERVAL 2 DAY AND fetched_at + INTERVAL 5 MINUTE)

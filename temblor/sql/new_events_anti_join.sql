-- Decoded messages whose id is not a stored id; a null id never matches.
WITH m AS (
  SELECT msg_offset, CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
  FROM quake_messages),
d AS (
  SELECT msg_offset,
    CASE WHEN json_valid(raw) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT'
         THEN json_extract_string(CASE WHEN json_valid(raw) THEN raw END, '$.id') END AS id
  FROM m)
SELECT msg_offset, id FROM d
WHERE id IS NULL OR id NOT IN (SELECT id FROM quake_events WHERE id IS NOT NULL)

-- Messages that cannot load: null, empty, not one JSON object, or without an id.
WITH m AS (
  SELECT msg_offset, CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
  FROM quake_messages),
r AS (
  SELECT msg_offset, raw,
    CASE WHEN raw IS NULL THEN 'null_value'
         WHEN length(raw) = 0 THEN 'empty'
         WHEN NOT json_valid(raw) THEN 'malformed'
         WHEN json_type(CASE WHEN json_valid(raw) THEN raw END) <> 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(CASE WHEN json_valid(raw) THEN raw END, '$.id') IS NULL
           THEN 'null_id'
    END AS reason
  FROM m)
SELECT msg_offset, reason, raw FROM r WHERE reason IS NOT NULL

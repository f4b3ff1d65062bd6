-- Documents whose body repeats an earlier landing, with that first landing.
WITH ranked AS (
  SELECT doc_id, body, first_value(doc_id) OVER (PARTITION BY body ORDER BY fetched_at, doc_id) AS first_doc_id
  FROM feed_documents WHERE body IS NOT NULL)
SELECT doc_id, first_doc_id FROM ranked WHERE doc_id <> first_doc_id

-- Distinct non-null stored ids.
SELECT DISTINCT id FROM quake_events WHERE id IS NOT NULL

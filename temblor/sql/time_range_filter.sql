-- Rows with 2026-04-10 <= time < 2026-04-17 (UTC).
SELECT * FROM quake_events
WHERE "time" >= TIMESTAMPTZ '2026-04-10 00:00:00+00' AND "time" < TIMESTAMPTZ '2026-04-17 00:00:00+00'

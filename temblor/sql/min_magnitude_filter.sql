-- Rows at or above magnitude 0.
SELECT * FROM quake_events WHERE mag >= 0 AND NOT isnan(mag)

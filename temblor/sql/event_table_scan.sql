-- Every stored row.
SELECT * FROM quake_events

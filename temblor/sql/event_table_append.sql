-- Every stored row, appended to a new table and read back.
SELECT * FROM quake_events

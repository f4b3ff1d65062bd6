-- The hourly chart; an empty table draws none.
SELECT * FROM @hourly_chart@ WHERE EXISTS (SELECT 1 FROM quake_events)

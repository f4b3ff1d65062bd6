-- UTC hour of every row with a time.
SELECT id, CAST(((epoch_us("time") % 86400000000) + 86400000000) % 86400000000 // 3600000000 AS INTEGER) AS utc_hour FROM quake_events WHERE "time" IS NOT NULL

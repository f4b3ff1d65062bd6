-- Id, UTC hour and chart label of every row with a time.
SELECT id,
  CAST(((epoch_us("time") % 86400000000) + 86400000000) % 86400000000 // 3600000000 AS INTEGER)
    AS utc_hour,
  printf('%02d:00 - %02d:59',
    ((epoch_us("time") % 86400000000) + 86400000000) % 86400000000 // 3600000000,
    ((epoch_us("time") % 86400000000) + 86400000000) % 86400000000 // 3600000000) AS hour_label
FROM quake_events WHERE "time" IS NOT NULL

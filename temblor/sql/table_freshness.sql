-- Latest generated time and whether the table holds any row.
SELECT max(generated) AS latest_generated, count(*) > 0 AS has_rows
FROM quake_events

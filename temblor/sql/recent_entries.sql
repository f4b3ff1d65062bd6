-- The five most recent rows by generated, time, id (descending, nulls last).
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY generated DESC NULLS LAST, "time" DESC NULLS LAST,
                                 id DESC NULLS LAST) AS INTEGER) AS pos,
         generated, metadata_url, metadata_title, title, "time", geometry_coordinates, id
  FROM quake_events)
WHERE pos <= 5

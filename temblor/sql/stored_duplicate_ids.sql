-- Ids stored in more than one row, with their number of distinct versions.
WITH r AS (SELECT id, count(*) AS n_rows FROM quake_events WHERE id IS NOT NULL GROUP BY id),
v AS (SELECT id, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM quake_events WHERE id IS NOT NULL) GROUP BY id)
SELECT r.id, r.n_rows, v.n_versions FROM r JOIN v USING (id) WHERE r.n_rows > 1

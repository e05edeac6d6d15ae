WITH points AS (FROM stations)
SELECT gid AS from_gid, to_gid, count(*) AS sites, count(DISTINCT substation_id) AS substations, sum(metres) / 1000 AS total_km
FROM links LEFT JOIN homes USING (id)
LEFT JOIN (SELECT id AS substation_id, min(gid) AS to_gid FROM ($inside_municipalities) GROUP BY id) USING (substation_id)
GROUP BY gid, to_gid

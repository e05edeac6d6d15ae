WITH points AS (FROM sites ANTI JOIN site_zones USING (id)), outline AS (FROM zone_edges)
SELECT id AS site_id, first(shape ORDER BY distance_m, shape) AS zone_id, min(distance_m) AS distance_m, count(*) AS zones_nearby
FROM ($outline_distances) found
WHERE found.distance_m <= 1000
GROUP BY id

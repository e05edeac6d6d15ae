SELECT id AS site_id, verdict, 'zone' AS reason, zone_id, NULL::BIGINT AS substation_id, NULL::DOUBLE AS distance_m
FROM verdicts JOIN site_zones USING (id)
UNION ALL
SELECT id, verdict, if(verdicts.lon IS NULL, 'unlocated', 'no_grid'), NULL, substation_id, metres
FROM verdicts LEFT JOIN (FROM site_distances WHERE choice = 1) USING (id)
WHERE NOT near_grid

WITH points AS (FROM sites ANTI JOIN homes USING (id) WHERE $is_located), outline AS (FROM border_edges)
SELECT id AS site_id, gid, municipality, distance_m
FROM points
LEFT JOIN (FROM ($outline_distances) WHERE distance_m <= 50000) USING (id)
LEFT JOIN municipalities ON gid = shape
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, gid) = 1

WITH points AS (FROM sites), outline AS (FROM zone_edges),
close_zones AS (SELECT id, shape AS zone_id FROM ($outline_distances) WHERE distance_m <= 100)
FROM (
    SELECT id AS site_id, verdict,
           id IN (SELECT id FROM close_zones)
               AND id NOT IN (SELECT id FROM site_zones ANTI JOIN close_zones USING (id, zone_id)) AS near_zone_outline,
           id IN (SELECT id FROM site_distances WHERE choice = 1 AND abs(metres - 30000) <= 100) AS near_grid_limit
    FROM verdicts
)
WHERE near_zone_outline OR near_grid_limit

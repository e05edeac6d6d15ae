-- The rows of "points" with their two flags.
SELECT *,
       id IN (SELECT id FROM ($station_distances) WHERE metres <= 30000) AS near_grid,
       id IN (SELECT id FROM ($inside_zones)) AS in_zone
FROM points

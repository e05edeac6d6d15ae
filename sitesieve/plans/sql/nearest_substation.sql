SELECT p.id AS site_id, p.name AS site, tech, s.id AS substation_id, s.name AS nearest_substation,
       round(metres / 1000, 1) AS distance_km
FROM sites p LEFT JOIN planar_links USING (id)
JOIN substations s ON s.id = coalesce(planar_links.substation_id, (SELECT min(id) FROM substations))

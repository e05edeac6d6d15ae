SELECT p.id AS site_id, substation_id, p.name AS site, s.name AS substation, round(metres / 1000, 1) AS distance_km
FROM in_range JOIN sites p USING (id) JOIN stations s ON s.id = substation_id

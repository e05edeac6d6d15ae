SELECT id AS site_id, g.substation_id, g.metres AS distance_m, p.substation_id AS planar_substation_id,
       p.metres AS planar_pick_m, g.substation_id <> p.substation_id AS differs
FROM site_distances g JOIN planar_links p USING (id)
WHERE choice = 1

SELECT id AS site_id, choice, substation_id, metres AS distance_m FROM site_distances WHERE choice <= 3

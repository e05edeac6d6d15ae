SELECT id AS site_id, substation_id FROM planar_ranks WHERE rank = 1

SELECT id AS site_id, rank, substation_id, degrees AS distance_degrees FROM planar_ranks WHERE rank <= 2

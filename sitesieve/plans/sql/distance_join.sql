SELECT id AS site_id, substation_id, metres AS distance_m FROM in_range

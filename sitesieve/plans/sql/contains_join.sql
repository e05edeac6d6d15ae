SELECT id AS site_id, zone_id FROM site_zones

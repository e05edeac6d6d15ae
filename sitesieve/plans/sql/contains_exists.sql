SELECT id AS site_id, id IN (SELECT id FROM site_zones) AS in_zone FROM sites

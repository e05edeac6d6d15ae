SELECT id AS site_id, id IN (SELECT id FROM in_range) AS near_grid FROM sites

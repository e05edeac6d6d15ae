SELECT id AS site_id, name AS site, row_number() OVER (ORDER BY lower(name), name, id) AS row_no FROM sites

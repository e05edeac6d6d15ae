SELECT id AS site_id, lon AS x, lat AS y, if($is_located, 4326, NULL) AS srid FROM sites

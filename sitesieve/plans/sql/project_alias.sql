SELECT id AS site_id, name AS site, tech FROM candidate_sites

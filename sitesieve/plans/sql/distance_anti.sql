SELECT id AS site_id, name AS site FROM sites ANTI JOIN in_range USING (id)

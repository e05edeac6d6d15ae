SELECT id AS site_id, name AS site, tech, near_grid AS grid_within_30km, in_zone AS in_exclusion_zone, verdict
FROM verdicts

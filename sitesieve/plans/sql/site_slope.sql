SELECT id AS site_id, elevation_m, slope_pct FROM slopes

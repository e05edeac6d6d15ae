SELECT sites.id AS site_id, shape AS line_id, voltage_kv, distance_m
FROM sites LEFT JOIN nearest_lines USING (id) LEFT JOIN grid_lines ON grid_lines.id = shape

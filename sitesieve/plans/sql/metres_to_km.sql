SELECT id AS line_id, length_m / 1000 AS length_km FROM grid_lines

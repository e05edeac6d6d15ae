SELECT cells_per_degree, floor(lon * cells_per_degree)::INT AS cell_x, floor(lat * cells_per_degree)::INT AS cell_y,
       $verdict_counts
FROM verdicts, unnest([1, 8, 64]) zooms(cells_per_degree)
WHERE $is_located
GROUP BY ALL

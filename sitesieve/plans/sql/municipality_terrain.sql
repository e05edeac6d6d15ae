WITH points AS (
    SELECT {'x': cell_x, 'y': cell_y, 'height': height} AS id, (cell_x + 0.5) / 128 AS lon, (cell_y + 0.5) / 128 AS lat
    FROM heights
)
SELECT gid, count(id) AS cells, min(id.height) AS min_m, max(id.height) AS max_m, avg(id.height) AS mean_m
FROM municipalities LEFT JOIN ($inside_municipalities) USING (gid)
GROUP BY gid

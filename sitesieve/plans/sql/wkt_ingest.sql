SELECT id AS zone_id, status, (len(geom[1]) - 1)::INT AS holes, len(flatten(geom[1]))::INT AS vertices, xmin, ymin, xmax, ymax
FROM zones
LEFT JOIN (SELECT id, min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax FROM zone_edges GROUP BY id) USING (id)

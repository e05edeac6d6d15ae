WITH crossed AS (
    SELECT a.id, $sides_of_ends
    FROM zone_edges a JOIN zone_edges b
      ON a.id = b.id AND (a.ring_no < b.ring_no OR (a.ring_no = b.ring_no AND a.edge_no < b.edge_no))
),
points AS (SELECT {'zone': e.id, 'ring': ring_no, 'vertex': edge_no} AS id, x1 AS lon, y1 AS lat FROM zone_edges e WHERE ring_no > 1),
outline AS (FROM zone_edges WHERE ring_no = 1),
anchored AS (SELECT DISTINCT shape, id.ring FROM ($inside) WHERE id.zone = shape)
SELECT *, doubled_vertices + crossings + stray_holes = 0 AS is_clean
FROM (
    SELECT z.id AS zone_id,
           (SELECT count(*) FROM zone_edges e WHERE e.id = z.id AND x1 = x2 AND y1 = y2) AS doubled_vertices,
           (SELECT count(*) FROM crossed c WHERE c.id = z.id AND a_about_b < 0 AND b_about_a < 0) AS crossings,
           len(rings) - 1 - (SELECT count(*) FROM anchored WHERE shape = z.id) AS stray_holes
    FROM zones z WHERE status = 'ok'
)

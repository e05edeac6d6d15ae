-- The edges of each geom in "shapes".
SELECT id, part_no, ring_no, edge_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM (
    SELECT id, part_no, ring_no, unnest(range(1, len(ring))) AS edge_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT id, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
        FROM (SELECT id, generate_subscripts(geom, 1) AS part_no, unnest(geom) AS part FROM shapes)
    )
)

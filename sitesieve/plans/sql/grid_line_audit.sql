WITH drawings AS (
    SELECT id, ($paths)[1] AS drawing FROM grid_lines
    WHERE regexp_full_match(lower(wkt), '\s*linestring\s*\($vertex(,$vertex)+\)\s*')
),
shapes AS (SELECT id, [[drawing]] AS geom FROM drawings),
outline AS (
    FROM ($edges)
    QUALIFY bool_and(greatest(abs(x1), abs(x2)) <= 180 AND greatest(abs(y1), abs(y2)) <= 90) OVER (PARTITION BY id)
),
lengths AS (
    WITH pairs AS (SELECT id, x1 AS lon1, y1 AS lat1, x2 AS lon2, y2 AS lat2 FROM outline)
    SELECT id, sum(metres) AS drawn_m FROM ($geodesic) GROUP BY id
),
tips AS (
    SELECT id, true AS is_first, arg_min(x1, edge_no) AS lon1, arg_min(y1, edge_no) AS lat1 FROM outline GROUP BY id
    UNION ALL
    SELECT id, false, arg_max(x2, edge_no), arg_max(y2, edge_no) FROM outline GROUP BY id
),
ends AS (
    SELECT l.id, unnest([true, false]) AS is_from, unnest([a.lon, b.lon]) AS lon2, unnest([a.lat, b.lat]) AS lat2
    FROM grid_lines l JOIN stations a ON a.id = from_id JOIN stations b ON b.id = to_id
),
gaps AS (
    WITH pairs AS (SELECT id, is_first = is_from AS is_forward, lon1, lat1, lon2, lat2 FROM tips JOIN ends USING (id))
    SELECT id, least(max(metres) FILTER (is_forward), max(metres) FILTER (NOT is_forward)) AS end_gap_m
    FROM ($geodesic) GROUP BY id
)
SELECT id AS line_id,
       CASE WHEN drawn_m IS NULL THEN 'not_drawn'
            WHEN end_gap_m IS NULL THEN 'end_not_located'
            WHEN from_id = to_id THEN 'loop'
            WHEN end_gap_m > 100 THEN 'drawn_elsewhere'
            WHEN length_m IS NULL OR length_m <= 0 THEN 'no_length'
            WHEN length_m < drawn_m - 200 THEN 'shorter_than_drawn'
            ELSE 'ok' END AS finding,
       length_m, drawn_m, end_gap_m
FROM grid_lines LEFT JOIN lengths USING (id) LEFT JOIN gaps USING (id)

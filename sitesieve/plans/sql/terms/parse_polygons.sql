-- The rows of "texts" with the rings in their wkt, a status, and a geom where that is 'ok'.
SELECT *, CASE WHEN status = 'ok' THEN [rings] END AS geom
FROM (
    SELECT *, CASE WHEN wkt IS NULL THEN 'missing'
                   WHEN rings IS NULL THEN 'not_polygon'
                   WHEN list_min([len(r) FOR r IN rings]) < 4 THEN 'short_ring'
                   WHEN list_bool_or([r[1] <> r[-1] FOR r IN rings]) THEN 'open_ring'
                   WHEN list_bool_or([abs(v.x) > 180 OR abs(v.y) > 90 FOR v IN flatten(rings)]) THEN 'out_of_range'
                   ELSE 'ok' END AS status
    FROM (
        SELECT *, CASE WHEN regexp_full_match(
            regexp_replace(lower(wkt), '\($vertex(,$vertex)*\)', 'R', 'g'), '\s*polygon\s*\(\s*R\s*(,\s*R\s*)*\)\s*'
        ) THEN $paths END AS rings
        FROM texts
    )
)

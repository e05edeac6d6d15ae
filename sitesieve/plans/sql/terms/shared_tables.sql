sites AS (SELECT $cleaned_position FROM candidate_sites),
stations AS (FROM substations WHERE $is_located),
edits AS (SELECT DISTINCT $cleaned_position FROM site_changes),
latest_edits AS (FROM edits QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY changed_at DESC, change_id DESC) = 1),
current_sites AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM sites WHERE id NOT IN (SELECT site_id FROM edits)
    UNION ALL
    SELECT site_id, name, tech, lon, lat, change_id FROM latest_edits WHERE op <> 'delete'
),
uploads AS (
    SELECT *, coalesce(wkt IS NULL OR (coalesce(srid, 0) IN (0, 4326) AND $is_located), false) AS accepted
    FROM (
        SELECT *, sent.x AS lon, sent.y AS lat
        FROM (
            SELECT *, CASE WHEN regexp_full_match(lower(wkt), '\s*point\s*\($vertex\)\s*') THEN ($paths)[1][1] END AS sent
            FROM site_uploads
        )
    )
),
zones AS (WITH texts AS (FROM exclusion_zones) $parse_polygons),
zone_edges AS (WITH shapes AS (FROM zones) $edges),
border_edges AS (
    WITH shapes AS (
        SELECT gid AS id, geom FROM municipalities
        WHERE list_bool_and([coalesce(len(part) > 0, false) FOR part IN geom])
          AND list_bool_and([coalesce(len(r) >= 4 AND r[1] = r[-1], false) FOR r IN flatten(geom)])
          AND list_bool_and([coalesce(abs(v.x) <= 180 AND abs(v.y) <= 90, false) FOR v IN flatten(flatten(geom))])
    )
    $edges
),
site_zones AS (WITH points AS (FROM sites) $inside_zones),
site_municipalities AS (WITH points AS (FROM sites) $inside_municipalities),
homes AS (SELECT id, min(gid) AS gid FROM site_municipalities GROUP BY id),
site_distances AS (WITH points AS (FROM sites) $station_distances),
in_range AS (FROM site_distances WHERE metres <= 30000),
links AS (FROM in_range WHERE choice = 1 AND id NOT IN (SELECT id FROM site_zones)),
verdicts AS (
    SELECT *, $verdict AS verdict
    FROM (SELECT *, id IN (SELECT id FROM in_range) AS near_grid, id IN (SELECT id FROM site_zones) AS in_zone FROM sites)
),
planar_ranks AS (
    SELECT p.id, s.id AS substation_id, p.lon AS lon1, p.lat AS lat1, s.lon AS lon2, s.lat AS lat2,
           sqrt((lon1 - lon2) ** 2 + (lat1 - lat2) ** 2) AS degrees,
           row_number() OVER (PARTITION BY p.id ORDER BY degrees, s.id)::INT AS rank
    FROM (FROM sites WHERE $is_located) p, stations s
),
planar_links AS (WITH pairs AS (FROM planar_ranks WHERE rank = 1) $geodesic),
line_spans AS (
    WITH ends AS (SELECT $cleaned_position FROM substations),
    pairs AS (
        SELECT l.id AS line_id, from_id, to_id, length_m, a.lon AS lon1, a.lat AS lat1, b.lon AS lon2, b.lat AS lat2
        FROM grid_lines l JOIN ends a ON a.id = from_id JOIN ends b ON b.id = to_id
    )
    $geodesic
),
nearest_lines AS (
    WITH points AS (FROM sites),
    shapes AS (
        SELECT id, [$paths] AS geom FROM grid_lines
        WHERE regexp_full_match(lower(wkt), '\s*linestring\s*\($vertex(,$vertex)+\)\s*')
    ),
    outline AS (
        FROM ($edges)
        QUALIFY bool_and(greatest(abs(x1), abs(x2)) <= 180 AND greatest(abs(y1), abs(y2)) <= 90) OVER (PARTITION BY id)
    )
    FROM ($outline_distances) WHERE distance_m <= 30000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, shape) = 1
),
land_uses AS (
    WITH points AS (FROM sites), texts AS (FROM land_parcels), shapes AS ($parse_polygons), outline AS ($edges)
    SELECT found.*, nullif(lower(trim(land_use, ' ')), '') AS land_use
    FROM (SELECT id, count(*) AS parcels, max(shape) AS parcel_id FROM ($inside) GROUP BY id) found
    JOIN land_parcels ON land_parcels.id = parcel_id
),
heights AS (
    SELECT 16 * tile_x + k % 16 AS cell_x, 16 * tile_y + k // 16 AS cell_y, heights[k + 1]::INT AS height
    FROM (FROM terrain_tiles QUALIFY id = max(id) OVER (PARTITION BY tile_x, tile_y)), range(256) entries(k)
    WHERE height <> -9999
),
slopes AS (
    SELECT id, own.height AS elevation_m,
           100 * sqrt(((e.height - w.height) * 64 / east_m) ** 2 + ((n.height - s.height) * 64 / north_m) ** 2) AS slope_pct
    FROM (
        SELECT *, $degree_lengths
        FROM (SELECT id, floor(128 * lon) AS x, floor(128 * sites.lat) AS y, (y + 0.5) / 128 AS lat FROM sites)
    )
    LEFT JOIN heights own ON own.cell_x = x AND own.cell_y = y
    LEFT JOIN heights e ON e.cell_x = x + 1 AND e.cell_y = y
    LEFT JOIN heights w ON w.cell_x = x - 1 AND w.cell_y = y
    LEFT JOIN heights n ON n.cell_x = x AND n.cell_y = y + 1
    LEFT JOIN heights s ON s.cell_x = x AND s.cell_y = y - 1
),
named_site AS (
    SELECT count(*) AS matches, if(matches = 1, min(lon), NULL) AS lon1, if(matches = 1, min(lat), NULL) AS lat1
    FROM sites WHERE name = 'Ostrumel Solar'
),
named_station AS (
    SELECT count(*) AS matches, if(matches = 1, min(lon), NULL) AS lon2, if(matches = 1, min(lat), NULL) AS lat2
    FROM (SELECT $cleaned_position FROM substations) WHERE name = 'Ostrumel SS'
)

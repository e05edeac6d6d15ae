WITH unprojected AS (
    SELECT id, part_no, ring_no, edge_no, unnest([1, 2]) AS side, unnest([x1, x2]) AS lon, unnest([y1, y2]) AS lat, meridian
    FROM border_edges
    JOIN (SELECT id, 6 * (floor(((min(x1) + max(x1)) / 2 + 180) / 6) + 1) - 183 AS meridian FROM border_edges GROUP BY id) USING (id)
),
projected AS ($utm),
rings AS (
    SELECT id, ring_no, abs(sum((a.easting - b.easting) * (a.northing + b.northing))) / 2 AS area,
           sum(sqrt((a.easting - b.easting) ** 2 + (a.northing - b.northing) ** 2)) AS length
    FROM projected a JOIN projected b USING (id, part_no, ring_no, edge_no)
    WHERE a.side < b.side
    GROUP BY id, part_no, ring_no
)
SELECT *, if(area_km2 > 0, site_count / area_km2, NULL) AS sites_per_km2
FROM (
    SELECT gid, sum(if(ring_no = 1, area, -area)) / 1e6 AS area_km2, sum(length) / 1e3 AS perimeter_km,
           (SELECT count(*) FROM site_municipalities s WHERE s.gid = m.gid) AS site_count
    FROM municipalities m LEFT JOIN rings ON id = gid
    GROUP BY gid
)

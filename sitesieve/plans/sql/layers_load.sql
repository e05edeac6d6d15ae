SELECT layer, id, name,
       CASE WHEN $is_refused THEN 'refused' WHEN $is_located THEN 'loaded' ELSE 'no_geometry' END AS status,
       if($is_located, 4326, NULL) AS srid, if($is_located, 1, NULL) AS vertices,
       if($is_located, lon, NULL) AS xmin, if($is_located, lat, NULL) AS ymin, xmin AS xmax, ymin AS ymax
FROM (
    SELECT 'candidate_sites' AS layer, id, name, lon, lat FROM candidate_sites
    UNION ALL
    SELECT 'substations', id, name, lon, lat FROM substations
)
UNION ALL
SELECT 'exclusion_zones', id, name, CASE status WHEN 'ok' THEN 'loaded' WHEN 'missing' THEN 'no_geometry' ELSE 'refused' END,
       if(status = 'ok', 4326, NULL), len(flatten(geom[1]))::INT, xmin, ymin, xmax, ymax
FROM zones
LEFT JOIN (SELECT id, min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax FROM zone_edges GROUP BY id) USING (id)

WITH versions AS (
    SELECT DISTINCT zone_id, change_id, changed_at, if(op = 'delete', NULL, wkt) AS wkt FROM zone_changes
    UNION ALL
    SELECT id, NULL, '-infinity'::TIMESTAMPTZ, wkt FROM exclusion_zones
),
texts AS (SELECT {'zone': zone_id, 'change': change_id, 'since': changed_at} AS id, wkt FROM versions),
points AS (SELECT change_id AS id, * FROM edits WHERE op <> 'delete'), shapes AS ($parse_polygons), outline AS ($edges)
SELECT p.change_id, shape.zone AS zone_id, site_id, shape.change AS zone_change_id
FROM ($inside) JOIN points p USING (id)
WHERE shape.since <= p.changed_at AND NOT EXISTS (
    FROM zone_changes later
    WHERE later.zone_id = shape.zone AND later.changed_at <= p.changed_at
      AND (later.changed_at > shape.since OR (later.changed_at = shape.since AND later.change_id > shape.change))
)

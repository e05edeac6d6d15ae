WITH latest AS (FROM zone_changes QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY changed_at DESC, change_id DESC) = 1),
texts AS (
    SELECT id, wkt FROM exclusion_zones WHERE id NOT IN (SELECT zone_id FROM latest)
    UNION ALL
    SELECT zone_id, wkt FROM latest WHERE op <> 'delete'
),
points AS (FROM sites), shapes AS ($parse_polygons), outline AS ($edges)
SELECT id AS site_id, verdict AS old_verdict, $verdict AS new_verdict
FROM (SELECT * REPLACE (id IN (SELECT id FROM ($inside)) AS in_zone) FROM verdicts)
WHERE old_verdict <> new_verdict

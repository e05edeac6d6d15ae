SELECT site_id, change_id, name, tech, lon, lat, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY site_id ORDER BY changed_at NULLS FIRST) AS valid_to, valid_to IS NULL AS is_current
FROM (
    (FROM edits QUALIFY change_id = max(change_id) OVER (PARTITION BY site_id, changed_at))
    UNION ALL BY NAME
    SELECT id AS site_id, 'start' AS op, name, tech, lon, lat FROM sites
)
QUALIFY op <> 'delete'

WITH points AS (SELECT change_id AS id, * FROM edits WHERE op <> 'delete'),
steps AS (
    SELECT edits.*, coalesce(now.zones, []) AS after,
           coalesce(lag(after) OVER (PARTITION BY site_id ORDER BY changed_at, change_id), start.zones, []) AS before
    FROM edits
    LEFT JOIN (SELECT id, list(zone_id) AS zones FROM ($inside_zones) GROUP BY id) now ON now.id = change_id
    LEFT JOIN (SELECT id, list(zone_id) AS zones FROM site_zones GROUP BY id) start ON start.id = site_id
)
SELECT change_id, zone_id, site_id, changed_at, if(zone_id IN after, 'enter', 'exit') AS movement
FROM (SELECT *, unnest(before || after) AS zone_id FROM steps)
WHERE (zone_id IN before) <> (zone_id IN after)

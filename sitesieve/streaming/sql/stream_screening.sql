WITH points AS (SELECT change_id AS id, * FROM edits WHERE op <> 'delete')
SELECT change_id, site_id, changed_at, gid, $verdict AS verdict
FROM ($screen) LEFT JOIN (SELECT id, min(gid) AS gid FROM ($inside_municipalities) GROUP BY id) USING (id)

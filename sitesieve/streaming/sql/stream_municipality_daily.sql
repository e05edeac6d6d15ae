WITH points AS (SELECT change_id AS id, * FROM edits WHERE op <> 'delete')
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, gid, count(*) AS changes,
       count(*) FILTER (id IN (SELECT id FROM ($inside_zones))) AS protected_changes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_changes
FROM points LEFT JOIN (SELECT id, min(gid) AS gid FROM ($inside_municipalities) GROUP BY id) USING (id)
GROUP BY change_date, gid

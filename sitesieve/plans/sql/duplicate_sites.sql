SELECT id AS site_id, min(id) OVER alike AS kept_id, count(*) OVER alike AS group_size
FROM sites
WHERE $is_located
WINDOW alike AS (PARTITION BY lon, lat, lower(trim(coalesce(name, ''), ' ')))
QUALIFY id > kept_id

SELECT id, NULL::BIGINT AS upload_id, name, tech, lon, lat FROM sites
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sites) + row_number() OVER (ORDER BY upload_id), upload_id, name, tech, lon, lat
FROM uploads WHERE accepted

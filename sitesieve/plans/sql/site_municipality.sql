SELECT id AS site_id, name AS site, tech, gid, municipality
FROM sites LEFT JOIN site_municipalities USING (id) LEFT JOIN municipalities USING (gid)

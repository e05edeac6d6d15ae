SELECT gid, municipality, id AS site_id, name AS site, tech
FROM municipalities LEFT JOIN site_municipalities USING (gid) LEFT JOIN sites USING (id)

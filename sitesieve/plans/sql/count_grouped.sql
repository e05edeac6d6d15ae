SELECT gid, count(id) AS site_count FROM municipalities LEFT JOIN site_municipalities USING (gid) GROUP BY gid

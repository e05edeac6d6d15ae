WITH points AS (FROM current_sites)
SELECT gid, $verdict AS verdict, count(*) AS sites
FROM ($screen) LEFT JOIN (SELECT id, min(gid) AS gid FROM ($inside_municipalities) GROUP BY id) USING (id)
GROUP BY ALL

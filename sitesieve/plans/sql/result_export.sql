SELECT row_number() OVER (ORDER BY verdict, lower(name), id, gid) AS row_no,
       id AS site_id, name AS site, tech, gid, municipality, verdict
FROM verdicts LEFT JOIN site_municipalities USING (id) LEFT JOIN municipalities USING (gid)

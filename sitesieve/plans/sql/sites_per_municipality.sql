SELECT municipality, count(id) AS site_count,
       row_number() OVER (ORDER BY site_count DESC, lower(municipality), municipality) AS row_no
FROM municipalities LEFT JOIN site_municipalities USING (gid)
GROUP BY municipality

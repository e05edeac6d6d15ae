SELECT name AS site, count(*) AS sites, row_number() OVER (ORDER BY count(*) DESC, lower(name), name) AS row_no
FROM candidate_sites
GROUP BY name

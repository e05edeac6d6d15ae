SELECT z.id AS zone_id, z.name AS exclusion_zone, count(b.id) AS sites_inside, count(*) FILTER (sole) AS sole_sites,
       count(*) FILTER (sole AND near_grid) AS freed_sites
FROM exclusion_zones z
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY id) = 1 AS sole FROM site_zones JOIN verdicts USING (id)) b ON b.zone_id = z.id
GROUP BY z.id, z.name

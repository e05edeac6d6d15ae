SELECT s.id AS substation_id, s.name AS substation, count(metres) AS sites_in_range,
       count(*) FILTER (clear) AS clear_sites, count(*) FILTER (clear AND choice = 1) AS assigned_sites,
       avg(metres) FILTER (clear AND choice = 1) AS mean_assigned_m
FROM substations s
LEFT JOIN (SELECT *, id NOT IN (SELECT id FROM site_zones) AS clear FROM in_range) r ON r.substation_id = s.id
GROUP BY s.id, s.name

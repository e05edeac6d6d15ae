SELECT s.id AS substation_id, count(links.id) - count(fallback.id) AS stranded_sites,
       count(fallback.id) AS rerouted_sites, max(fallback.metres) AS max_fallback_m
FROM substations s
LEFT JOIN links ON links.substation_id = s.id
LEFT JOIN in_range fallback ON fallback.id = links.id AND fallback.choice = 2
GROUP BY s.id

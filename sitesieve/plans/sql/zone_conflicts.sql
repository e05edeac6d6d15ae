SELECT p.id AS site_id, zone_id, p.name AS site, z.name AS exclusion_zone
FROM site_zones JOIN sites p USING (id) JOIN exclusion_zones z ON z.id = zone_id

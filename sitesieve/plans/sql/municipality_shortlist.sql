SELECT gid, row_number() OVER (PARTITION BY gid ORDER BY metres, id)::INT AS place,
       id AS site_id, name AS site, substation_id, metres AS distance_m
FROM links JOIN site_municipalities USING (id) JOIN sites USING (id)
QUALIFY place <= 5

WITH measured AS (FROM planar_links WHERE lon1 BETWEEN 1 AND 41 AND lon2 BETWEEN 1 AND 41)
SELECT id AS site_id, substation_id, round(printf('%.14e', degrees)::DECIMAL(38, 18), 4)::DOUBLE AS raw_4326_degrees,
       round(metres, 1) AS geography_metres, utm34s_metres
FROM planar_links LEFT JOIN ($utm34s_lengths) USING (id)

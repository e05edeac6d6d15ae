WITH pairs AS (
    SELECT 1 AS id, a.matches AS site_matches, b.matches AS substation_matches, lon1, lat1, lon2, lat2
    FROM named_site a, named_station b
),
measured AS ($geodesic)
SELECT site_matches, substation_matches, round(sqrt((lon1 - lon2) ** 2 + (lat1 - lat2) ** 2), 4) AS raw_4326_degrees,
       round(metres, 1) AS geography_metres, utm34s_metres
FROM measured LEFT JOIN ($utm34s_lengths) USING (id)

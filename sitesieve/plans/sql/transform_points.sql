WITH unprojected AS (
    SELECT id, lon, lat, least(floor((lon + 180) / 6) + 1, 60)::INT AS utm_zone, 6 * utm_zone - 183 AS meridian
    FROM sites WHERE lat BETWEEN -80 AND 84
)
SELECT id AS site_id, if(p.lat >= 0, 32600, 32700) + utm_zone AS srid, easting, northing + if(p.lat >= 0, 0, 1e7) AS northing
FROM sites LEFT JOIN ($utm) p USING (id)

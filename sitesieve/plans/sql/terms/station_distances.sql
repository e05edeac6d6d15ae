-- Each located one of "points" with the substations within 60 km and those about as near as its third nearest.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY metres, substation_id)::INT AS choice
FROM (
    WITH pairs AS (
        SELECT p.id, s.id AS substation_id, p.lon AS lon1, p.lat AS lat1, s.lon AS lon2, s.lat AS lat2,
               12742000 * asin(least(1, sqrt(sin(radians(lat2 - lat1) / 2) ** 2
                   + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2))) AS roughly
        FROM (FROM points WHERE $is_located) p, stations s
        QUALIFY roughly <= 60000 + 1.02 * list_max(min(roughly, 3) OVER (PARTITION BY p.id))
    )
    $geodesic
)

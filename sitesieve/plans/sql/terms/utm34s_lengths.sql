-- The length in UTM zone 34S of each row of "measured".
SELECT id, round(sqrt((max(easting) - min(easting)) ** 2 + (max(northing) - min(northing)) ** 2), 1) AS utm34s_metres
FROM (
    WITH unprojected AS (
        SELECT id, 21 AS meridian, unnest([lon1, lon2]) AS lon, unnest([lat1, lat2]) AS lat
        FROM measured WHERE metres IS NOT NULL
    )
    $utm
)
GROUP BY id

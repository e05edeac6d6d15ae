SELECT id AS site_id, 6378137 * cos(reduced) * cos(radians(lon)) AS x, 6378137 * cos(reduced) * sin(radians(lon)) AS y,
       6356752.314245179 * sin(reduced) AS z
FROM (SELECT *, atan(6356752.314245179 / 6378137 * tan(radians(lat))) AS reduced FROM sites WHERE $is_located)

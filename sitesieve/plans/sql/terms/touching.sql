-- Each of "points" with the shapes, given by the edges in "outline", that it is inside or on a ring of.
SELECT id, shape, bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
FROM (
    SELECT p.id, p.lon, p.lat, e.id AS shape, x1, y1, x2, y2, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM points p JOIN outline e ON p.lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE $is_located
)
GROUP BY id, shape
HAVING on_ring OR count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1

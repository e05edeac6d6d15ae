-- The distance, in its local plane, from each of "points" to each shape in "outline" within half a degree of latitude.
SELECT id, shape, round(min(sqrt((ax + t * dx) ** 2 + (ay + t * dy) ** 2)), 1) AS distance_m
FROM (
    SELECT p.id, e.id AS shape, (x1 - lon) * east_m AS ax, (y1 - lat) * north_m AS ay,
           (x2 - x1) * east_m AS dx, (y2 - y1) * north_m AS dy,
           least(1, greatest(0, -(ax * dx + ay * dy) / nullif(dx * dx + dy * dy, 0))) AS t
    FROM (SELECT *, $degree_lengths FROM points) p
    JOIN outline e ON lat BETWEEN least(y1, y2) - 0.5 AND greatest(y1, y2) + 0.5
)
GROUP BY id, shape

SELECT id AS gid, district, least([x1, y1], [x2, y2]) AS low, greatest([x1, y1], [x2, y2]) AS high,
       low[1] AS lon1, low[2] AS lat1, high[1] AS lon2, high[2] AS lat2
FROM border_edges JOIN municipalities m ON m.gid = id
WHERE low <> high

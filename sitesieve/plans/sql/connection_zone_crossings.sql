WITH points AS (FROM stations),
cables AS (SELECT id, substation_id, lon1 AS x1, lat1 AS y1, lon2 AS x2, lat2 AS y2 FROM links WHERE abs(lon1 - lon2) <= 180),
meetings AS (
    SELECT a.id, b.id AS zone_id, substation_id, $sides_of_ends
    FROM cables a JOIN zone_edges b
      ON least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
     AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
)
SELECT id AS site_id, zone_id, substation_id, bool_or(ends_inside) AS substation_inside
FROM (
    SELECT id, zone_id, substation_id, false AS ends_inside FROM meetings WHERE a_about_b <= 0 AND b_about_a <= 0
    UNION ALL
    SELECT cables.id, zone_id, substation_id, true FROM cables JOIN ($inside_zones) held ON held.id = substation_id
)
GROUP BY ALL

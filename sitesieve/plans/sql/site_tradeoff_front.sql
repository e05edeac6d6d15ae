WITH entrants AS (
    SELECT gid, id AS site_id, round(metres, 1) AS distance_m, round(slopes.slope_pct, 1) AS slope_pct
    FROM links JOIN slopes USING (id) JOIN site_municipalities USING (id)
    WHERE slopes.slope_pct IS NOT NULL
)
FROM entrants a ANTI JOIN entrants b
  ON b.gid = a.gid AND b.distance_m <= a.distance_m AND b.slope_pct <= a.slope_pct
 AND (b.distance_m < a.distance_m OR b.slope_pct < a.slope_pct)

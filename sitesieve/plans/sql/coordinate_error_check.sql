WITH strays AS (FROM candidate_sites ANTI JOIN homes USING (id)),
on_border AS (WITH points AS (FROM strays), outline AS (FROM border_edges) $touching),
swapped AS (WITH points(id, lon, lat) AS (SELECT id, lat, lon FROM strays) $inside_municipalities),
negated AS (WITH points(id, lon, lat) AS (SELECT id, lon, -lat FROM strays) $inside_municipalities)
SELECT id AS site_id, cause, CASE cause WHEN 'swapped' THEN if_swapped WHEN 'wrong_sign' THEN if_negated END AS suggested_gid
FROM (
    SELECT *, CASE WHEN coalesce(isnan(lon) OR isnan(lat), true) THEN 'missing'
                   WHEN lon = 0 AND lat = 0 THEN 'zero'
                   WHEN id IN (SELECT id FROM on_border) THEN 'on_border'
                   WHEN if_swapped IS NOT NULL THEN 'swapped'
                   WHEN if_negated IS NOT NULL THEN 'wrong_sign'
                   WHEN NOT $is_located THEN 'out_of_range'
                   ELSE 'outside' END AS cause
    FROM strays
    LEFT JOIN (SELECT id, min(gid) AS if_swapped FROM swapped GROUP BY id) USING (id)
    LEFT JOIN (SELECT id, min(gid) AS if_negated FROM negated GROUP BY id) USING (id)
)

SELECT radius_km, technology AS tech, $verdict_counts
FROM (
    SELECT *, $verdict AS verdict
    FROM (
        SELECT radius_km, coalesce(nullif(lower(trim(tech, ' ')), ''), 'unknown') AS technology, in_zone,
               metres <= 1000 * radius_km AS near_grid
        FROM verdicts LEFT JOIN (FROM site_distances WHERE choice = 1) USING (id), unnest([5, 10, 20, 30, 50]) radii(radius_km)
    )
)
GROUP BY radius_km, technology

SELECT id AS site_id,
       CASE WHEN in_zone THEN verdicts.verdict
            WHEN land_use IN ('urban', 'water', 'wetland') THEN 'REJECT - land use'
            WHEN slope_pct > 10 THEN 'REVIEW - steep ground'
            WHEN id IN (SELECT id FROM nearest_lines) THEN 'PASS - screenable'
            ELSE verdicts.verdict END AS verdict,
       land_use IS NULL OR slope_pct IS NULL AS data_gap
FROM verdicts JOIN slopes USING (id) LEFT JOIN land_uses USING (id)

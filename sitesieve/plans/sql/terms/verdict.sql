CASE WHEN in_zone THEN 'REJECT - protected land'
     WHEN near_grid THEN 'PASS - screenable'
     ELSE 'REVIEW - no grid within 30 km' END

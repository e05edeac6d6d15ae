SELECT upload_id,
       CASE WHEN wkt IS NULL THEN 'no_geometry'
            WHEN regexp_matches(lower(wkt), '^\s*(linestring|polygon|multi|geometrycollection)') THEN 'wrong_kind'
            WHEN sent IS NULL THEN 'malformed'
            WHEN srid NOT IN (0, 4326) THEN 'wrong_srid'
            WHEN NOT accepted THEN 'out_of_range'
            ELSE 'ok' END AS status,
       accepted, if(accepted, sent.x, NULL) AS lon, if(accepted, sent.y, NULL) AS lat
FROM uploads

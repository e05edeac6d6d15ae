SELECT upload_id, lon AS x, lat AS y, if(sent IS NULL, NULL, coalesce(nullif(srid, 0), 4326)) AS srid FROM uploads

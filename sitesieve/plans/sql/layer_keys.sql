SELECT upload_id, row_number() OVER (ORDER BY upload_id) AS id FROM site_uploads

* REPLACE (CASE WHEN $is_located THEN lon END AS lon, CASE WHEN $is_located THEN lat END AS lat)

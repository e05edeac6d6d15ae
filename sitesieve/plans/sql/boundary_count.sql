SELECT count(gid) AS municipalities_loaded FROM municipalities

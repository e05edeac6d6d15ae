WITH pairs AS (SELECT id, lon AS lon1, lat AS lat1, lon2, lat2 FROM sites, named_station)
SELECT id AS site_id, metres AS distance_m FROM ($geodesic)

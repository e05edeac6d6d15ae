SELECT batch_id, count(*) AS uploads, count(*) FILTER (u.accepted) AS accepted, count(*) FILTER (NOT u.accepted) AS refused,
       count(*) FILTER (wkt IS NULL) AS without_geometry
FROM uploads u
GROUP BY batch_id

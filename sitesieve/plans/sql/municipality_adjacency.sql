WITH pairs AS (SELECT DISTINCT * FROM ($undirected_borders)), measured AS ($geodesic)
SELECT a.gid AS gid_a, b.gid AS gid_b, count(*) AS shared_edges, sum(a.metres) AS border_m,
       coalesce(a.district = b.district, false) AS same_district
FROM measured a JOIN measured b USING (low, high)
WHERE a.gid < b.gid
GROUP BY ALL

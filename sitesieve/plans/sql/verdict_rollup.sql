WITH placed AS (FROM verdicts LEFT JOIN homes USING (id))
SELECT ['municipality', 'district', 'province'][1 + grouping(gid) + grouping(district)] AS tier,
       province, district, gid, count(id) AS sites, $verdict_counts
FROM municipalities LEFT JOIN placed USING (gid)
GROUP BY province, ROLLUP (district, gid)
UNION ALL
SELECT 'unassigned', NULL, NULL, NULL, count(*), $verdict_counts FROM placed WHERE gid IS NULL
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), $verdict_counts FROM placed

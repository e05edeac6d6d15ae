SELECT id AS site_id, province, verdict, count(*) OVER (PARTITION BY province, verdict) AS stratum_sites
FROM verdicts LEFT JOIN homes USING (id) LEFT JOIN municipalities USING (gid)
QUALIFY row_number() OVER (PARTITION BY province, verdict ORDER BY sha256(id::VARCHAR)) <= 20

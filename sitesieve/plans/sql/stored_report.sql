SELECT id AS site_id, NULL::BIGINT AS upload_id, name AS site, tech, gid, municipality, verdict AS first_verdict, verdict
FROM verdicts LEFT JOIN site_municipalities USING (id) LEFT JOIN municipalities USING (gid)

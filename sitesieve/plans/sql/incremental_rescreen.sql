WITH points AS (FROM current_sites)
SELECT id AS site_id, before.verdict AS old_verdict, after.verdict AS new_verdict
FROM verdicts before FULL JOIN (SELECT id, $verdict AS verdict FROM ($screen)) after USING (id)
WHERE old_verdict IS DISTINCT FROM new_verdict

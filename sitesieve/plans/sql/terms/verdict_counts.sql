count(*) FILTER (verdict LIKE 'PASS%') AS pass_sites,
count(*) FILTER (verdict LIKE 'REVIEW%') AS review_sites,
count(*) FILTER (verdict LIKE 'REJECT%') AS reject_sites

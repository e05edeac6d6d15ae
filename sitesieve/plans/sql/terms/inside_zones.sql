SELECT id, shape AS zone_id FROM (WITH outline AS (FROM zone_edges) $inside)

SELECT id, shape AS gid FROM (WITH outline AS (FROM border_edges) $inside)

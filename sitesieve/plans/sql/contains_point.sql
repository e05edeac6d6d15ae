WITH points AS (FROM sites), outline AS (FROM border_edges)
SELECT id AS site_id, shape AS gid, NOT on_ring AS is_inside FROM ($touching)

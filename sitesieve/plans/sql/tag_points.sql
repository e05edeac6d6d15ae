WITH points AS (FROM stations)
SELECT id AS substation_id, gid FROM substations LEFT JOIN ($inside_municipalities) USING (id)

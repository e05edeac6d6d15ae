WITH RECURSIVE joins AS (
    SELECT unnest([from_id, to_id]) AS a, unnest([to_id, from_id]) AS b, voltage_kv FROM grid_lines
    WHERE from_id IN (SELECT id FROM substations) AND to_id IN (SELECT id FROM substations)
),
reach(id, a) AS (SELECT id, id FROM substations UNION SELECT id, b FROM reach JOIN joins USING (a))
SELECT id AS substation_id, min(a) AS island_id, count(DISTINCT a) AS island_size, max(voltage_kv) AS island_max_kv
FROM reach LEFT JOIN joins USING (a)
GROUP BY id

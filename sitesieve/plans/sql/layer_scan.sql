SELECT id AS substation_id, name AS substation, lon, lat FROM (SELECT $cleaned_position FROM substations)

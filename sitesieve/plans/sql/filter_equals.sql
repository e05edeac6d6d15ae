SELECT id AS site_id, tech, lon, lat FROM sites WHERE name = 'Ostrumel Solar'

SELECT id AS site_id, round(printf('%.14e', lon)::DECIMAL(38, 18), 4)::DOUBLE AS lon,
       round(printf('%.14e', lat)::DECIMAL(38, 18), 4)::DOUBLE AS lat
FROM sites

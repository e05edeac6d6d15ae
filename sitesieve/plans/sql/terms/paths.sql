[
    [{'x': v[1]::DOUBLE, 'y': v[2]::DOUBLE} FOR v IN [regexp_extract_all(t, '\S+') FOR t IN string_split(path, ',')]]
    FOR path IN regexp_extract_all(wkt, '\(([^()]*)\)', 1)
]

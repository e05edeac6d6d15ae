radians(6378137 * cos(radians(lat)) / sqrt(1 - 0.0066943799901413165 * sin(radians(lat)) ** 2)) AS east_m,
radians(6335439.327292821 / (1 - 0.0066943799901413165 * sin(radians(lat)) ** 2) ** 1.5) AS north_m

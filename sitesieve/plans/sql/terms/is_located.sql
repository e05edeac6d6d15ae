coalesce(isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90, false)

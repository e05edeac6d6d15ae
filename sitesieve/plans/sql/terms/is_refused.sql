coalesce(isnan(lon) OR isnan(lat) OR abs(lon) > 180 OR abs(lat) > 90, false)

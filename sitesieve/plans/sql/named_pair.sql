SELECT lon1 AS site_lon, lat1 AS site_lat, lon2 AS substation_lon, lat2 AS substation_lat FROM named_site, named_station

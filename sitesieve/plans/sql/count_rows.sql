SELECT count(*) AS sites, count(lon) AS located_sites FROM sites

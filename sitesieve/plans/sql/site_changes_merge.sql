FROM current_sites

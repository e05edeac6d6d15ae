SELECT in_zone, near_grid, verdict, count(*) AS sites FROM verdicts GROUP BY ALL

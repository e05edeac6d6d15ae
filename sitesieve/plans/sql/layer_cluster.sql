FROM candidate_sites WHERE lon BETWEEN 23.9 AND 24.05 AND lat BETWEEN -29.0 AND -28.85

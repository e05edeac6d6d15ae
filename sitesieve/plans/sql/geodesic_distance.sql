SELECT line_id, metres AS distance_m, length_m FROM line_spans

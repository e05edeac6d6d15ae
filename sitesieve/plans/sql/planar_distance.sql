SELECT line_id, sqrt((lon1 - lon2) ** 2 + (lat1 - lat2) ** 2) AS distance_degrees FROM line_spans

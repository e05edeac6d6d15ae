SELECT line_id, from_id, to_id FROM line_spans WHERE metres <= 30000

SELECT $cleaned_position FROM (FROM substations WHERE NOT $is_refused)

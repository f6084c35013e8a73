SELECT * EXCLUDE (customer_type, bike_type) FROM {sheet_lines}

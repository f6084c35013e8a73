WITH missing AS (FROM {sheet_lines} WHERE order_number IS NOT NULL AND NOT {is_stored_order(order_number)})
SELECT * FROM {appended_units({with_neighbours_details(missing)})}

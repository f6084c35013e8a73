SELECT source_system, row_id, vehicle_plate, customer_type, bike_type, delivery_date FROM {completed_lines}

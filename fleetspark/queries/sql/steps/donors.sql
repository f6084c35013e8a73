SELECT vehicle_plate, log_id, {clean(customer_type)} AS customer_type, {clean(bike_type)} AS bike_type, delivery_date
FROM part_logs
WHERE {clean(customer_type)} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_plate ORDER BY created_at DESC NULLS LAST, log_id DESC) = 1

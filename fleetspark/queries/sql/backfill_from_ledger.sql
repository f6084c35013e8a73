SELECT
    row_id, vehicle_plate,
    coalesce(own_type, customer_type) AS customer_type,
    coalesce(own_model, bike_type) AS bike_type,
    coalesce(own_date, delivery_date) AS delivery_date,
    CASE WHEN own_type IS NULL
        OR own_model IS NULL AND donor.bike_type IS NOT NULL
        OR own_date IS NULL AND donor.delivery_date IS NOT NULL
        THEN log_id
    END AS donor_log_id
FROM (
    SELECT
        row_id, upper({clean(vehicle_license_plate)}) AS vehicle_plate, {clean(customer_type)} AS own_type,
        {clean(bike_type)} AS own_model, {read_time(delivery_date)}::DATE AS own_date
    FROM part_usage
)
LEFT JOIN {donors} donor USING (vehicle_plate)

SELECT * REPLACE (
    {nearest(customer_type)} AS customer_type,
    {nearest(bike_type)} AS bike_type,
    {nearest(delivery_date)} AS delivery_date
)
FROM (
    SELECT
        line.* REPLACE (
            coalesce(if(source_system = 'service_items', line.customer_type, NULL), asset.customer_type)
                AS customer_type,
            coalesce(line.bike_type, asset.bike_type) AS bike_type
        ),
        delivery_date, alt_customer_type, alt_bike_type
    FROM $1 line LEFT JOIN {vehicles} asset ON plate_key = {plate_key(vehicle_plate)}
    WHERE vehicle_plate IN ('B 0000 TST', 'XX 0001 QA') IS NOT TRUE
)
WINDOW history AS (
    PARTITION BY vehicle_plate, if(vehicle_plate IS NULL, source_system || row_id, '')
    ORDER BY created_at, source_system, row_id
)

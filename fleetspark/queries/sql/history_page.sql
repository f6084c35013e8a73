SELECT
    log_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, log_id) AS position,
    count(*) OVER () AS total_count, created_at, source_system, order_number, vehicle_plate, sku, item_name,
    bike_type, final_price, warranty_status, odometer, service_location_name,
    {location_category(service_location_name)} AS location_category
FROM part_logs
WHERE customer_type = 'GEL'
QUALIFY position BETWEEN 51 AND 100

SELECT log_id, created_at, order_number, vehicle_plate, sku, item_name, service_location_name, final_price, odometer
FROM part_logs
WHERE customer_type = 'GEL'
    AND warranty_status = 'NOT_COVERED'
    AND order_number ILIKE 'wo-%'
    AND created_at::DATE BETWEEN '2025-01-01' AND '2025-06-30'
    AND {location_category(service_location_name)} = 'Internal Repair'
    AND sku IN ('GEN-006', 'GEN-007') IS NOT TRUE

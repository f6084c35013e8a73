SELECT
    log_id, unit.created_at, order_number, vehicle_plate, sku, item_name, service_location_name, final_price,
    old_price, is_primed IS TRUE AS is_primed
FROM {decided_units} unit LEFT JOIN {tracking_status_upsert} USING (order_number, sku, vehicle_plate)
WHERE customer_type = 'GEL'
    AND warranty_coverage = 'NOT_COVERED'
    AND {location_category(service_location_name)} = 'Internal Repair'
    AND sku IN ('GEN-006', 'GEN-007', 'GEN-035') IS NOT TRUE

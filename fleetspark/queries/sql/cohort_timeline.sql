SELECT
    log_id, vehicle_plate, sku, item_name, date_trunc('month', created_at)::DATE AS month, created_at, total_no,
    yearly_no, final_price, odometer, warranty_coverage
FROM {decided_units}
WHERE vehicle_plate IS NOT NULL AND year(created_at) = 2025

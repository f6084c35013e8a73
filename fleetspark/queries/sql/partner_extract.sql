SELECT
    log_id, created_at, order_number, vehicle_plate, sku, item_name, service_location_name, final_price, odometer,
    bike_type, coalesce(delivery_date, created_at::DATE)::VARCHAR AS delivery_date, age_months, year_cycle,
    total_no, yearly_no, warranty_coverage
FROM {decided_units}
WHERE {is_partner(customer_type)}

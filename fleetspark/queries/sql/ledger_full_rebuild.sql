WITH decided AS {with_coverage({with_counters({as_units({completed_lines})})})}
SELECT
    source_system, row_id, unit_no, created_at, order_number, vehicle_plate, sku, item_name, service_location_name,
    customer_type, bike_type, delivery_date, final_price, old_price, odometer, age_months, year_cycle, total_no,
    yearly_no, customer_category, warranty_coverage
FROM {with_normalized_odometer(decided)}

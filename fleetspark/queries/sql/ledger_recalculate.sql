SELECT
    log_id, vehicle_plate, sku, warranty_status, odometer, delivery_date, age_months, year_cycle, total_no,
    yearly_no, customer_category, warranty_type, covered_for, limit_per_year, warranty_coverage
FROM {decided_units}

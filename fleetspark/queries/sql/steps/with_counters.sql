SELECT
    *,
    delivery_date IS NOT NULL AND created_at IS NOT NULL AS age_known,
    greatest(date_diff('month', delivery_date, created_at) - (day(created_at) < day(delivery_date))::INT, 0)::INT
        AS age_months,
    age_months // 12 AS year_cycle,
    vehicle_plate IS NULL OR sku IS NULL AS alone,
    if(alone, 1, row_number() OVER (PARTITION BY vehicle_plate, sku ORDER BY created_at, log_id)) AS total_no,
    if(alone, 1, row_number() OVER (PARTITION BY vehicle_plate, sku, year_cycle ORDER BY created_at, log_id))
        AS yearly_no
FROM $1

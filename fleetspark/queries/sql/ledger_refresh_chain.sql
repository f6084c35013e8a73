WITH patches AS (
    SELECT row_id, map(list(column_name), list(new_value)) AS patch FROM {part_usage_backfill} GROUP BY row_id
), patched AS (
    SELECT part_usage.* REPLACE (
        coalesce(patch['customer_type'], customer_type) AS customer_type,
        coalesce(patch['bike_type'], bike_type) AS bike_type,
        coalesce(patch['delivery_date'], delivery_date) AS delivery_date
    )
    FROM part_usage LEFT JOIN patches USING (row_id)
)
SELECT
    source_system, row_id, unit_no, created_at, order_number, vehicle_plate, sku, bike_type,
    coalesce(delivery_date, created_at::DATE)::VARCHAR AS delivery_date, final_price, odometer, total_no, yearly_no,
    warranty_coverage
FROM (WITH part_usage AS (FROM patched) FROM {ledger_full_rebuild})
WHERE customer_category = 'PARTNER_USER'

WITH stored AS {counted_units}, continued AS (
    SELECT fresh.* REPLACE (total_no + coalesce(total, 0) AS total_no, yearly_no + coalesce(yearly, 0) AS yearly_no)
    FROM {with_counters({as_units({with_partner_override($1)})})} fresh
    LEFT JOIN (SELECT vehicle_plate, sku, max(total_no) AS total FROM stored GROUP BY ALL) USING (vehicle_plate, sku)
    LEFT JOIN (SELECT vehicle_plate, sku, year_cycle, max(yearly_no) AS yearly FROM stored GROUP BY ALL)
        USING (vehicle_plate, sku, year_cycle)
)
SELECT
    source_system, row_id, unit_no, created_at, order_number, vehicle_plate, sku, customer_type, year_cycle,
    total_no, yearly_no, warranty_coverage
FROM {with_coverage(continued)}

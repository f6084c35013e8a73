WITH latest AS (FROM tracking_edits ORDER BY edited_at DESC, edit_id DESC LIMIT 1),
units AS (FROM {decided_units}),
found AS (
    SELECT 'vehicle_plate' AS lookup_by, * FROM units WHERE vehicle_plate IN (SELECT vehicle_plate FROM latest)
    UNION ALL
    SELECT 'order_number', * FROM units WHERE order_number IN (SELECT order_number FROM latest)
    UNION ALL
    SELECT 'sku', * FROM units WHERE sku IN (SELECT sku FROM latest)
)
SELECT
    lookup_by, log_id,
    row_number() OVER (PARTITION BY lookup_by ORDER BY created_at DESC NULLS LAST, log_id) AS position,
    count(*) OVER (PARTITION BY lookup_by) AS hits,
    created_at, order_number, vehicle_plate, sku, item_name, service_location_name, final_price, odometer,
    total_no, yearly_no, warranty_coverage
FROM found

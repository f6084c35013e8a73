SELECT
    vehicle_plate, item_name,
    row_number() OVER (PARTITION BY vehicle_plate, item_name ORDER BY created_at, log_id) AS column_no,
    log_id, coalesce(format('{:,}', odometer), '-') AS cell, warranty_coverage = 'PACKAGE_SERVICE' AS is_package,
    total_no > 1 AND yearly_no = 1 AS is_reset, is_package OR is_reset AS highlighted
FROM {decided_units}
WHERE vehicle_plate IS NOT NULL AND item_name IS NOT NULL

SELECT
    order_number, sku, vehicle_plate,
    row_number() OVER (ORDER BY primed_at DESC, order_number, sku, vehicle_plate) AS position,
    primed_at, primed_by, notes
FROM {tracking_status_upsert}
WHERE is_primed

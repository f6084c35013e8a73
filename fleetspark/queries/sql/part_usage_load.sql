WITH uploaded AS (
    SELECT
        coalesce(lower({clean(order_number)}), '') AS order_key, coalesce(lower({clean(sku)}), '') AS sku_key, row_id,
        {read_time(created_at)} AS created_at, {clean(vehicle_license_plate)} AS vehicle_license_plate,
        coalesce({clean(line.customer_type)}, asset.customer_type) AS channel,
        coalesce({clean(line.bike_type)}, asset.bike_type) AS model,
        coalesce({read_time(line.delivery_date)}::DATE, asset.delivery_date) AS delivered,
        export_date >= '2026-01-01' AS is_second
    FROM part_usage line LEFT JOIN {vehicles} asset ON plate_key = {plate_key(vehicle_license_plate)}
)
SELECT
    order_key, sku_key, row_id, created_at, vehicle_license_plate,
    coalesce({nearest(channel)}, 'UNKNOWN') AS customer_type,
    coalesce({nearest(model)}, 'UNKNOWN') AS bike_type,
    coalesce({nearest(delivered)}, created_at::DATE) AS delivery_date
FROM uploaded
WINDOW history AS (
    PARTITION BY is_second, vehicle_license_plate, if(vehicle_license_plate IS NULL, row_id, 0)
    ORDER BY created_at, row_id
)
QUALIFY row_number() OVER (PARTITION BY order_key, sku_key ORDER BY is_second, created_at, row_id) = 1

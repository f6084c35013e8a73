WITH cells AS (
    SELECT 'service_items' AS source_system, 'BF-' AS prefix, qty AS fitted, * FROM service_items
    UNION ALL BY NAME
    SELECT 'part_usage' AS source_system, '' AS prefix, coalesce({clean(final_quantity)}, quantity) AS fitted, *
    FROM part_usage
), typed AS (
    SELECT
        source_system, row_id,
        {read_time(created_at)} AS created_at,
        left(prefix || {clean(order_number)}, 100) AS order_number,
        left(upper({clean(vehicle_license_plate)}), 50) AS vehicle_plate,
        left(upper({clean(sku)}), 100) AS sku,
        left({clean(item_name)}, 255) AS item_name,
        left({clean(service_location_name)}, 100) AS service_location_name,
        {number(fitted)} AS quantity,
        {number(base_price)} AS unit_price,
        {number(final_price)} AS final_price,
        {number(subtotal_price)} AS subtotal_price,
        {number(old_price)} AS old_price,
        trunc({number(odometer)})::BIGINT AS odometer,
        {clean(customer_type)} AS customer_type,
        {clean(bike_type)} AS bike_type
    FROM cells
)
SELECT typed.* REPLACE (
    CASE WHEN source_system = 'part_usage' AND subtotal_price = 0 AND quantity > 0 AND final_price > 0
        THEN coalesce(try_cast(quantity::DECIMAL(30, 2) * final_price AS DECIMAL(15, 2)), 0)
        ELSE subtotal_price
    END AS subtotal_price,
    coalesce(nullif(old_price, 0), landed_price, 0) AS old_price
)
FROM typed LEFT JOIN {catalog_terms} ON catalog_sku = {clean(sku)}

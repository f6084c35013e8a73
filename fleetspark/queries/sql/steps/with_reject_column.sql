SELECT
    *, {clean(final_price)} AS price, {clean(odometer)} AS km,
    CASE
        WHEN {clean(created_at)} IS NOT NULL AND {read_time(created_at)} IS NULL THEN 'created_at'
        WHEN length({clean(order_number)}) > 100 THEN 'order_number'
        WHEN length({clean(vehicle_license_plate)}) > 50 THEN 'vehicle_license_plate'
        WHEN length({clean(sku)}) > 100 THEN 'sku'
        WHEN length({clean(item_name)}) > 255 THEN 'item_name'
        WHEN {clean(quantity)} NOT SIMILAR TO '-?\d{1,8}(\.\d+)?' THEN 'quantity'
        WHEN price NOT SIMILAR TO '-?\d{1,13}(\.\d+)?' THEN 'final_price'
        WHEN km NOT SIMILAR TO '-?\d+' OR km IS NOT NULL AND try_cast(km AS INT) IS NULL THEN 'odometer'
    END AS reject_column
FROM $1

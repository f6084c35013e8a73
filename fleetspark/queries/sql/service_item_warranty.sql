WITH items AS (
    SELECT
        row_id, {read_time(created_at)} AS fitted, {clean(vehicle_license_plate)} AS plate, {clean(sku)} AS sku,
        {clean(item_name)} AS name,
        if(upper({clean(service_items.customer_type)}) = 'EKB', 'DIRECT_USER', 'PARTNER_USER') AS class,
        greatest(coalesce({whole_days(fitted - asset.delivery_date)} * 100 // 3044, 6), 0)::INT AS age_months
    FROM service_items LEFT JOIN {vehicles} asset ON plate_key = {plate_key(vehicle_license_plate)}
)
SELECT
    row_id, age_months,
    row_number() OVER (
        PARTITION BY plate, coalesce(sku, name), age_months // 12 ORDER BY fitted, row_id
    ) AS replacement_no,
    {counter_label} AS warranty,
    if(warranty IN ('PACKAGE_SERVICE', 'WARRANTY'), 'Operator', 'Partner') AS payer
FROM items LEFT JOIN {catalog_terms} ON catalog_sku = sku

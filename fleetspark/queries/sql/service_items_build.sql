WITH fleet AS {vehicles}, products AS (
    SELECT
        {clean(part_name)} AS name, {clean(sku)} AS sku, {clean(product_name)} AS product,
        {clean(warranty_type)} AS warranty_type, {clean(covered_for)} AS covered_for,
        trunc({number(limit_per_year)}) AS limit_per_year, trunc({number(warranty_months)}) AS warranty_months,
        coalesce(try_cast(
            regexp_extract(regexp_replace({trimmed(base_price)}, 'Rp|[ .,]', '', 'g'), '^[+-]?\d+$') AS DECIMAL(15, 2)
        ), 0) AS base_price
    FROM part_catalog
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1
), kept AS (
    SELECT *, row_number() OVER (ORDER BY created_at, row_id, position) AS place
    FROM {named_pieces}
    WHERE order_id IS NOT NULL AND ignore_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_license_plate, order_id, part_name ORDER BY created_at, row_id, position
    ) = 1
), numbered AS (
    SELECT
        order_id, vehicle_license_plate, created_at, place, products.*,
        if(part_name = 'Bearing 6201', 2, 1) AS quantity,
        if(upper(kept.customer_type) = 'EKB', 'DIRECT_USER', 'PARTNER_USER') AS class,
        greatest(coalesce({whole_days(created_at - delivery_date)} * 100 // 3044, 6), 0) AS age_months,
        row_number() OVER (
            PARTITION BY vehicle_license_plate, coalesce(sku, product), age_months // 12 ORDER BY place
        ) AS replacement_no
    FROM kept JOIN products ON name = part_name LEFT JOIN fleet ON plate_key = {plate_key(vehicle_license_plate)}
)
SELECT
    order_id, sku, {counter_label} AS warranty, arg_min(vehicle_license_plate, place) AS vehicle_license_plate,
    arg_min(product, place) AS item_name, arg_min(created_at, place) AS created_at,
    arg_min(base_price, place) AS base_price, sum(quantity)::BIGINT AS qty,
    {total(base_price * quantity)} AS subtotal_price, string_agg(replacement_no, ',' ORDER BY place) AS replacement_nos
FROM numbered
GROUP BY 1, 2, 3

SELECT
    row_id, source AS data_source, vehicle_license_plate, odometer,
    typed * CASE WHEN typed < 1000 THEN 1000 WHEN typed < 10000 THEN 10 ELSE 1 END AS total_price,
    nullif(array_to_string(
        list_filter(pieces, lambda piece, place: list_position(lowered, lower(piece)) = place), ', '
    ), '') AS item_name,
    customer_name, driver_category, service_location_name, service_type, completed_by, customer_problems,
    action_description
FROM (
    SELECT
        *,
        {digits(price)} * if(price ILIKE '%k%', 1000, 1) AS typed,
        list_transform(pieces, lambda piece: lower(piece)) AS lowered
    FROM {form_fields}
    WHERE counts
)

WITH marks AS (
    SELECT source_system, max(created_at) AS mark FROM part_logs WHERE customer_type <> '' GROUP BY ALL
), newer AS (
    SELECT line.* REPLACE (
        coalesce(line.customer_type, donor.customer_type) AS customer_type,
        coalesce(line.bike_type, donor.bike_type) AS bike_type,
        coalesce(line.delivery_date, donor.delivery_date) AS delivery_date
    )
    FROM {with_neighbours_details({sheet_lines})} line
    LEFT JOIN {donors} donor USING (vehicle_plate)
    LEFT JOIN marks USING (source_system)
    WHERE mark IS NULL OR created_at > mark
)
SELECT * FROM {appended_units(newer)} WHERE NOT {is_stored_order(order_number)}

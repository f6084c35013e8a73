WITH with_fallbacks AS (
    SELECT * REPLACE (
        coalesce(customer_type, alt_customer_type, 'UNKNOWN') AS customer_type,
        coalesce(bike_type, alt_bike_type, 'UNKNOWN') AS bike_type
    )
    FROM {with_neighbours_details({sheet_lines})}
)
FROM {with_partner_override(with_fallbacks)}

SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS position
FROM part_logs UNPIVOT (
    value FOR facet IN (vehicle_plate, item_name, customer_type, warranty_status, sku, service_location_name)
)
GROUP BY facet, value

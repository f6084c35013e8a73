SELECT
    *, row_number() OVER booking = 1 AS kept, first(source_system) OVER booking AS kept_source,
    first(row_id) OVER booking AS kept_row_id, count(*) OVER booking AS group_size
FROM $1
WINDOW booking AS (
    PARTITION BY vehicle_plate, sku, created_at::DATE, upper(service_location_name)
    ORDER BY (order_number ILIKE 'wo-%') IS NOT TRUE, created_at, source_system, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)

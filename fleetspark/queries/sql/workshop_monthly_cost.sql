SELECT
    date_trunc('month', created_at)::DATE AS month, {location_category(service_location_name)} AS location_category,
    count(*) AS units, count(DISTINCT order_number) AS orders, count(DISTINCT vehicle_plate) AS vehicles,
    {total(final_price)} AS charged, charged::DOUBLE / nullif(sum(charged) OVER (PARTITION BY month), 0) AS share
FROM part_logs
WHERE created_at IS NOT NULL
GROUP BY month, location_category

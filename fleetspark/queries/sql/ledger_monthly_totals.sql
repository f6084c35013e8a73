SELECT
    vehicle_plate, sku, date_trunc('month', created_at)::DATE AS month,
    count(*) AS units, max(created_at) AS latest_at, max(log_id) AS last_log_id
FROM part_logs
GROUP BY ALL

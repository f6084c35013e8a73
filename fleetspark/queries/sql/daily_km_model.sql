WITH trips AS (
    SELECT
        coalesce(upper(customer_type), 'UNKNOWN') AS customer_type, coalesce(upper(bike_type), 'UNKNOWN') AS bike_type,
        epoch_us(created_at - lag(created_at) OVER history) AS micros, micros / 86400000000 AS days,
        (odometer - lag(odometer) OVER history)::HUGEINT AS km
    FROM {visits}
    WHERE vehicle_vin IS NOT NULL AND created_at IS NOT NULL AND odometer > 0
    WINDOW history AS (PARTITION BY vehicle_vin ORDER BY created_at, row_id)
    QUALIFY days >= 1 AND micros BETWEEN km * 144000000 AND km * 8640000000
), rates AS (
    SELECT customer_type, bike_type, sum(km * days) / sum(days * days) AS km_per_day FROM trips GROUP BY ALL
)
SELECT
    customer_type, bike_type, count(*) AS pairs, km_per_day,
    round(avg(abs(km - km_per_day * days)), 3) AS mae_km, round(avg(abs(km - 150 * days)), 3) AS default_mae_km
FROM trips JOIN rates USING (customer_type, bike_type)
GROUP BY ALL

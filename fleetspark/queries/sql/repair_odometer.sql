WITH RECURSIVE orders AS {visits}, delivered AS (
    SELECT {clean(vin)} AS vehicle_vin, arg_min({read_time(delivery_date)}::DATE, row_id) AS day
    FROM assets
    GROUP BY ALL
), steps AS MATERIALIZED (
    SELECT
        row_id, vehicle_vin, reading::HUGEINT AS r, is_anomaly, row_number() OVER history AS step,
        epoch_us(created_at - day)::HUGEINT AS age,
        coalesce(nullif(epoch_us(created_at - lag(created_at) OVER history), 0), 864000000) AS gap
    FROM orders JOIN {flag_odometer_anomalies} USING (row_id) LEFT JOIN delivered USING (vehicle_vin)
    WHERE vehicle_vin IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY vehicle_vin ORDER BY created_at, row_id)
), repaired AS (
    SELECT row_id, vehicle_vin, step, CASE WHEN r > 0 THEN r WHEN age > 0 THEN {assumed_km(age)} ELSE r END AS p
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT
        steps.row_id, steps.vehicle_vin, steps.step,
        CASE
            WHEN p IS NULL THEN r
            WHEN r < p OR (r - p) * 144000000 > gap THEN if(
                age > 0 AND r * 8640000000 > age AND abs(r * 576000000 - age) < abs(p * 576000000 - age),
                r, {assumed_km((p * 576000000 + gap))}
            )
            WHEN r > 0 AND NOT is_anomaly THEN r
            ELSE {assumed_km((p * 576000000 + gap))}
        END
    FROM repaired JOIN steps ON steps.vehicle_vin = repaired.vehicle_vin AND steps.step = repaired.step + 1
)
SELECT row_id, orders.vehicle_vin, coalesce(p, if(odometer < 0, NULL, odometer))::BIGINT AS odometer_clean
FROM orders LEFT JOIN repaired USING (row_id)

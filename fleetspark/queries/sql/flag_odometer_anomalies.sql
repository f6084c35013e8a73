SELECT
    row_id, reading, micros / 86400000000 AS delta_days, delta_km, delta_km / nullif(delta_days, 0) AS km_per_day,
    (delta_km < 0 OR delta_km::HUGEINT * 144000000 > micros) IS TRUE AS is_anomaly,
    is_anomaly OR reading IS NULL OR (reading = 0 AND follows) AS needs_impute
FROM (
    SELECT
        row_id, if(odometer < 0, NULL, odometer) AS reading, reading - lag(reading) OVER history AS delta_km,
        epoch_us(created_at - lag(created_at) OVER history) AS micros, row_number() OVER history > 1 AS follows
    FROM {visits}
    WINDOW history AS (PARTITION BY vehicle_vin, if(vehicle_vin IS NULL, row_id, 0) ORDER BY created_at, row_id)
)

-- An island is a positive reading and the zeros after it, which add up their daily gains.
WITH gains AS (
    SELECT
        *,
        100 * coalesce({whole_days(created_at - lag(created_at) OVER history)}, 0) AS gain,
        count(*) FILTER (km > 0) OVER history AS island
    FROM (
        SELECT *, if(order_number IS NULL, log_id, 0) AS lone,
            greatest(max(odometer) OVER (PARTITION BY order_number, lone), 0) AS km
        FROM $1
    )
    WINDOW history AS (PARTITION BY vehicle_plate ORDER BY created_at, log_id)
), estimates AS (
    SELECT
        *,
        first({whole_days(created_at - delivery_date)}) OVER run AS days_old,
        CASE WHEN island > 0 THEN first(km) OVER run WHEN days_old IS NOT NULL THEN 100 * greatest(days_old, 0) END
            + sum(gain) OVER run - first(gain) OVER run AS estimate
    FROM gains
    WINDOW run AS (PARTITION BY vehicle_plate, island ORDER BY created_at, log_id)
)
SELECT * REPLACE (
    max(if(vehicle_plate IS NULL, km, coalesce(estimate, 0))) OVER (PARTITION BY order_number, lone)::BIGINT AS odometer
)
FROM estimates

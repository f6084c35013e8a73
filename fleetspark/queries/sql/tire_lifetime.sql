WITH tires AS (
    SELECT
        log_id, vehicle_plate, sku, created_at, final_price, coalesce(odometer, 0) AS km,
        {nearest(delivery_date)} AS delivered, {nearest({clean(customer_type)})} AS channel
    FROM part_logs
    WHERE vehicle_plate IS NOT NULL AND sku IS NOT NULL AND regexp_matches(item_name, 'tire|ban', 'i')
    WINDOW history AS (PARTITION BY vehicle_plate ORDER BY created_at DESC NULLS FIRST, log_id DESC)
)
SELECT
    log_id, vehicle_plate, sku, if({is_partner(channel)}, 'GEL', 'NON-GEL') AS cohort,
    row_number() OVER series AS replacement_no, lag(km, 1, 0) OVER series AS baseline_km,
    greatest(km - baseline_km, 0) AS life_km,
    round(
        greatest({whole_days(created_at - if(replacement_no = 1, delivered, lag(created_at) OVER series))}, 0) / 30.44,
        1
    ) AS life_months,
    final_price
FROM tires
WINDOW series AS (PARTITION BY vehicle_plate, sku ORDER BY created_at, log_id)

WITH vehicle_months AS (
    SELECT
        plate_key, coalesce(upper(bike_type), 'UNKNOWN') AS bike_type,
        date_trunc('quarter', delivery_date)::DATE AS delivery_quarter,
        month, date_diff('month', date_trunc('month', delivery_date), month) AS age
    FROM {vehicles}, range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(month)
    WHERE age >= 0
),
cases AS (
    FROM vehicle_months JOIN (
        SELECT DISTINCT {plate_key(vehicle_plate)} AS plate_key, date_trunc('month', created_at) AS month, sku
        FROM part_logs
        WHERE sku IS NOT NULL
    ) USING (plate_key, month)
),
rates AS (
    SELECT bike_type, age, sku, count(*) / any_value(exposure) AS rate
    FROM cases
    JOIN (SELECT bike_type, age, count(*) AS exposure FROM vehicle_months GROUP BY ALL) USING (bike_type, age)
    GROUP BY ALL
),
expectations AS (
    SELECT bike_type, delivery_quarter, sku, sum(rate) AS expected
    FROM vehicle_months JOIN rates USING (bike_type, age)
    GROUP BY ALL
),
batches AS (SELECT bike_type, delivery_quarter, count(*) AS vehicle_months FROM vehicle_months GROUP BY ALL)
SELECT
    bike_type, delivery_quarter, sku, vehicle_months, cases, expected, cases / expected AS ratio,
    cases >= 3 AND round((cases - expected) / sqrt(expected), 6) > 3 AS flagged
FROM (SELECT bike_type, delivery_quarter, sku, count(*) AS cases FROM cases GROUP BY ALL)
JOIN expectations USING (bike_type, delivery_quarter, sku)
JOIN batches USING (bike_type, delivery_quarter)

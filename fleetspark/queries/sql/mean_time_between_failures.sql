SELECT
    vehicle_license_plate, count(*) AS visits, min(day) AS first_day, max(day) AS last_day,
    avg(gap) AS mean_days, min(gap)::INT AS shortest_days, max(gap)::INT AS longest_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY vehicle_license_plate ORDER BY day) AS gap
    FROM (SELECT DISTINCT vehicle_license_plate, created_at::DATE AS day FROM {visits})
    WHERE columns(*) IS NOT NULL
)
GROUP BY ALL
HAVING visits > 1

WITH matches AS {complaint_matches}, days AS (
    SELECT DISTINCT vehicle_license_plate, problem_name, created_at::DATE AS day
    FROM {visits} JOIN matches USING (row_id)
)
SELECT
    vehicle_license_plate, problem_name, count(*) AS occurrences, count(*) FILTER (gap <= 30) AS recurrences,
    min(gap)::INT AS shortest_days, max(day) FILTER (gap <= 30) AS last_recurrence
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY vehicle_license_plate, problem_name ORDER BY day) AS gap
    FROM days
    WHERE columns(*) IS NOT NULL
)
GROUP BY ALL
HAVING recurrences > 0

WITH days AS (
    SELECT
        called_at::DATE AS call_day, count(*) AS calls,
        avg(response_minutes) FILTER (response_minutes >= 0) AS response,
        avg(customer_rating) FILTER (customer_rating BETWEEN 1 AND 5) AS rating
    FROM (SELECT DISTINCT * FROM roadside_calls WHERE called_at IS NOT NULL)
    GROUP BY ALL
)
SELECT
    call_day, coalesce(sum(calls), 0)::BIGINT AS incidents, avg(response) AS mean_response, avg(rating) AS mean_rating,
    (mean_response > 30) IS TRUE AS over_target
FROM days
GROUP BY ROLLUP (call_day)

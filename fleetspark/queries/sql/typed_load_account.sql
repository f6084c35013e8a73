WITH loads AS (
    SELECT *, 'part_usage' AS load_id FROM part_usage
    UNION ALL BY NAME
    SELECT *, qty AS quantity, 'service_items' AS load_id FROM service_items
)
SELECT load_id, reject_column, count(*) AS lines
FROM {with_reject_column(loads)}
GROUP BY ALL

WITH orders AS {visits}, master AS (
    FROM (SELECT row_id, {clean(name)} AS name, {clean(location_id)} AS id, {clean(pattern)} AS pattern FROM workshops)
    WHERE name IS NOT NULL AND id IS NOT NULL
), spellings AS (
    SELECT typed, name, id, lower(name) = lower(typed) AS is_exact
    FROM (SELECT DISTINCT service_location_name AS typed FROM orders), master
    WHERE is_exact OR try(regexp_matches(typed, pattern, 'i'))
    QUALIFY row_number() OVER (PARTITION BY typed ORDER BY is_exact DESC, if(is_exact, -row_id, row_id)) = 1
)
SELECT
    row_id, order_id, coalesce(name, orders.service_location_name) AS service_location_name,
    id AS service_location_id, id IS NULL AS unresolved,
    CASE
        WHEN is_exact THEN 'EXACT_MATCH'
        WHEN NOT is_exact THEN 'PATTERN_MATCH'
        ELSE coalesce('NOT_IN_MASTER:' || orders.service_location_name, 'EMPTY_FROM_SOURCE')
    END AS status
FROM orders LEFT JOIN spellings ON typed = orders.service_location_name

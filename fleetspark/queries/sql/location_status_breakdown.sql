SELECT status, orders, percent, unresolved, if(unresolved AND place <= 20, place, NULL)::INT AS review_rank
FROM (
    SELECT
        status, unresolved, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS percent,
        row_number() OVER (PARTITION BY unresolved ORDER BY count(*) DESC, status) AS place
    FROM {work_orders_remap_locations}
    GROUP BY status, unresolved
)

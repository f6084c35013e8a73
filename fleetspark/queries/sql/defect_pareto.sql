SELECT
    sku, count(*) AS replacements, count(DISTINCT vehicle_plate) AS vehicles,
    count(*) / (SELECT nullif(count(DISTINCT vehicle_plate), 0) FROM part_logs) AS rate_per_vehicle,
    row_number() OVER ranking AS position, sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM part_logs
WHERE sku IS NOT NULL
GROUP BY sku
WINDOW ranking AS (ORDER BY count(*) DESC, sku)

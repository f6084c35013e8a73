SELECT
    coalesce(upper(bike_type), 'UNKNOWN') AS bike_type, count(*) AS vehicles, min(cost) AS min_cost,
    quantile_cont(cost, 0.25) AS q1_cost, median(cost) AS median_cost, quantile_cont(cost, 0.75) AS q3_cost,
    max(cost) AS max_cost
FROM {vehicle_costs}
GROUP BY 1

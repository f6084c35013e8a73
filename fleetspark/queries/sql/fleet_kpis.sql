SELECT status, count(*) AS vehicles, count(*) / nullif(max(count(*)) OVER (), 0) AS share, avg(cost) AS mean_cost
FROM (SELECT coalesce(status, 'Unknown') AS status, cost FROM {vehicle_costs})
GROUP BY ROLLUP (status)

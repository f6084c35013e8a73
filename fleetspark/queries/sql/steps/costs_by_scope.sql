SELECT 'all' AS scope, cost_per_km AS cost FROM {cost_per_km}
UNION ALL
SELECT 'top100', cost_per_km FROM {top_cost_vehicles}

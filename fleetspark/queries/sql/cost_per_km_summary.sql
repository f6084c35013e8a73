SELECT scope, count(cost) AS vehicles, avg(cost) AS mean_cost, median(cost) AS median_cost, max(cost) AS max_cost
FROM (VALUES ('all'), ('top100')) scopes(scope) LEFT JOIN {costs_by_scope} USING (scope)
GROUP BY scope

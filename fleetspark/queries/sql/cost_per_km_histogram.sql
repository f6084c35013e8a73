WITH costs AS {costs_by_scope}, bins AS (
    SELECT
        scope, bin::INT AS bin, low + (high - low) * (bin - 1) / 30 AS lower_edge,
        if(bin = 30, high, low + (high - low) * bin / 30) AS upper_edge
    FROM (SELECT scope, min(cost) AS low, max(cost) AS high FROM costs GROUP BY scope), range(1, 31) numbers(bin)
)
SELECT bins.*, count(cost) AS vehicles
FROM bins LEFT JOIN costs ON costs.scope = bins.scope AND cost >= lower_edge AND (cost < upper_edge OR bin = 30)
GROUP BY ALL

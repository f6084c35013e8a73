coalesce(
    last_value($1 IGNORE NULLS) OVER (history ROWS UNBOUNDED PRECEDING),
    first_value($1 IGNORE NULLS) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)

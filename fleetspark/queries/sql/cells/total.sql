coalesce(sum($1), 0)::DECIMAL(25, 2)

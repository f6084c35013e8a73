coalesce(try_cast(regexp_replace($1, '[^0-9.-]', '', 'g') AS DECIMAL(15, 2)), 0)

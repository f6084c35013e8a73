coalesce(try_cast(regexp_extract(regexp_replace($1, '\D', '', 'g'), '^\d{1,15}$') AS BIGINT), 0)

SELECT *, row_number() OVER (ORDER BY source_system, row_id, unit_no) AS log_id
FROM (
    SELECT *, unnest(generate_series(1, greatest(trunc(quantity), 1)::INT))::INT AS unit_no
    FROM {with_kept_line($1)}
    WHERE kept
)

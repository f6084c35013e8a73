-- White space is doubled first, so that neighbouring separators each have their own.
SELECT row_id, generate_subscripts(fragments, 1)::INT AS position, unnest(fragments) AS fragment
FROM (
    SELECT
        row_id,
        regexp_replace({plain_text(customer_problems)}, '[^a-z0-9,]', '\0\0', 'g') AS doubled,
        regexp_replace(doubled, '([^a-z0-9,])dan([^a-z0-9,])', '\1,\2', 'g') AS separated,
        replace(regexp_replace(separated, '([^a-z0-9,])[^a-z0-9,]', '\1', 'g'), chr(10), ',') AS split_text,
        {list_items(split_text)} AS fragments
    FROM {visits}
)

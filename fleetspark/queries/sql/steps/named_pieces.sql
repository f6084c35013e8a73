WITH mapped AS {map_parts_by_regex}, matched AS {fuzzy_match_parts}, orders AS {visits}
SELECT
    *,
    CASE
        WHEN part_name IS NULL THEN 'No Fuzzy Match Found'
        WHEN lower(part_name) = 'ignore part' THEN 'Marked as Ignore Part'
    END AS ignore_reason
FROM mapped JOIN matched USING (mapped_name) JOIN orders USING (row_id)

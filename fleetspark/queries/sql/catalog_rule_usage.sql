SELECT
    rule_id, pattern, part_name, count(piece) AS pieces, count(DISTINCT piece) AS spellings,
    CASE
        WHEN pattern IS NULL OR part_name IS NULL THEN 'incomplete'
        WHEN try(regexp_matches('', pattern)) IS NULL THEN 'invalid'
        WHEN pieces = 0 THEN 'unused'
        ELSE 'in use'
    END AS state
FROM {map_parts_by_regex}
RIGHT JOIN (SELECT row_id AS rule_id, {clean(pattern)} AS pattern, {clean(part_name)} AS part_name FROM part_catalog)
    USING (rule_id)
GROUP BY rule_id, pattern, part_name

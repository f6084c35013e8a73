SELECT
    source_system, mark, count(*) AS lines, count(*) FILTER (mark IS NULL OR created_at > mark) AS new_lines,
    count(*) - count(created_at) AS undated_lines, max(created_at) AS latest_at
FROM {sheet_lines}
LEFT JOIN (SELECT source_system, max(created_at) AS mark FROM part_logs WHERE customer_type <> '' GROUP BY ALL)
    USING (source_system)
GROUP BY ALL

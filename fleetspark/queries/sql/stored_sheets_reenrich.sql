-- Holds for sheets that have rows; for an empty one the query also reports its zero counts.
SELECT
    sheet, column_name, count(*) AS total_rows, count(*) - count(cell) AS missing_before,
    count(*) - count(coalesce(cell, listed)) AS missing_after
FROM (
    SELECT 'service_items' AS sheet, * FROM {detail_cells(service_items)}
    UNION ALL
    SELECT 'part_usage', * FROM {detail_cells(part_usage)}
)
GROUP BY ALL

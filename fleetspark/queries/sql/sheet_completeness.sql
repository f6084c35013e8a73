-- Holds for sheets that have rows; for an empty one the query also reports its zero counts.
SELECT * FROM {missing_cells(assets)}
UNION ALL
SELECT * FROM {missing_cells(work_orders)}
UNION ALL
SELECT * FROM {missing_cells(service_items)}
UNION ALL
SELECT * FROM {missing_cells(part_usage)}

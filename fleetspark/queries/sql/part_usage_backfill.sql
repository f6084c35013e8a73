WITH cells AS (
    SELECT
        row_id, plate, column_name, column_name = 'delivery_date' AS is_date,
        CASE
            WHEN is_date THEN nullif({read_time(cell)}::DATE::VARCHAR, service_day)
            WHEN lower(cell) <> 'unknown' THEN cell
        END AS own,
        if(lower(listed) = 'unknown', NULL, listed) AS from_asset,
        if(is_date, service_day, 'UNKNOWN') AS fallback
    FROM {detail_cells(part_usage)}
)
SELECT
    row_id, column_name, coalesce(neighbour, fallback) AS new_value,
    CASE WHEN neighbour IS NULL THEN 'fallback' WHEN from_asset IS NULL THEN 'history' ELSE 'asset' END AS origin
FROM (
    SELECT *, {nearest(coalesce(own, from_asset))} AS neighbour
    FROM cells
    WINDOW history AS (PARTITION BY column_name, plate, if(plate IS NULL, row_id, 0) ORDER BY row_id)
)
WHERE own IS NULL AND new_value IS NOT NULL

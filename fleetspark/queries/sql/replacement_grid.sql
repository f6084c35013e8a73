SELECT *
FROM (
    SELECT
        vehicle_plate, item_name, (column_no - 1) // 12 * 12 AS after, 'no_' || (column_no - after) AS heading,
        cell || if(highlighted, '*', '') AS shown
    FROM {replacement_matrix}
) PIVOT (
    max(shown) FOR heading IN (
        'no_1', 'no_2', 'no_3', 'no_4', 'no_5', 'no_6', 'no_7', 'no_8', 'no_9', 'no_10', 'no_11', 'no_12'
    )
)

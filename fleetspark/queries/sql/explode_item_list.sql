SELECT row_id, generate_subscripts(pieces, 1)::INT AS position, order_id, unnest(pieces) AS piece
FROM (
    SELECT
        row_id, order_id,
        replace(replace(replace(item_name, chr(10), ','), ' dan ', ','), ' & ', ',') AS joined,
        {list_items(replace(replace(joined, ' / ', ','), '• ', ','))} AS pieces
    FROM {visits}
)

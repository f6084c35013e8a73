SELECT
    upper({trimmed(order_number)}) AS order_key, count(*) AS lines, min(created_at) AS created_at,
    {total(subtotal_price)} AS amount
FROM {sheet_lines}
WHERE order_number IS NOT NULL AND NOT {is_stored_order(order_number)}
GROUP BY order_key

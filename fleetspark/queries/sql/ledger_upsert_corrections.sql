WITH incoming AS (
    SELECT * EXCLUDE (row_id), 'part_usage' AS source_system, TIMESTAMP '2026-07-07' AS ingested_at
    FROM (
        SELECT
            row_id, {clean(order_number)} AS order_number, upper({clean(sku)}) AS sku,
            {number(final_price)} AS final_price, {clean(status)} AS status, {clean(warranty)} AS warranty_status
        FROM part_usage
    )
    WHERE order_number IS NOT NULL AND sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, sku ORDER BY row_id DESC) = 1
)
SELECT log_id, order_number, sku, source_system, final_price, status, warranty_status, ingested_at, 'kept' AS action
FROM part_logs ANTI JOIN incoming USING (source_system, order_number, sku)
UNION ALL BY NAME
SELECT log_id, incoming.*, if(log_id IS NULL, 'inserted', 'updated') AS action
FROM incoming LEFT JOIN part_logs USING (source_system, order_number, sku)

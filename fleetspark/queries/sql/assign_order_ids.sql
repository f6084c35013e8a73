-- Holds while no millisecond runs out of its 4096 sequences.
WITH orders AS {visits}, lacking AS (
    SELECT
        row_id, created_at,
        greatest(epoch_us(created_at - TIMESTAMP '2024-01-01') // 1000, 0)::HUGEINT * 4194304 + 135168 AS base,
        row_number() OVER (PARTITION BY base ORDER BY vehicle_vin, row_id) AS turn
    FROM orders
    WHERE order_id IS NULL AND created_at IS NOT NULL
), free AS (
    SELECT
        base, sequence, 'WO-' || (base + sequence) AS id,
        row_number() OVER (PARTITION BY base ORDER BY sequence) AS turn
    FROM (SELECT DISTINCT base FROM lacking), range(4096) sequences(sequence)
    WHERE id NOT IN (SELECT order_id FROM orders WHERE order_id IS NOT NULL)
)
SELECT row_id, created_at, sequence::INT AS sequence, id AS order_id
FROM lacking JOIN free USING (base, turn)

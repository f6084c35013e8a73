WITH changes AS (
    SELECT *, is_primed IS TRUE AS flag
    FROM (SELECT DISTINCT * FROM tracking_edits)
    QUALIFY flag <> lag(flag, 1, false) OVER (PARTITION BY order_number, sku, vehicle_plate ORDER BY edited_at, edit_id)
)
SELECT
    order_number, sku, vehicle_plate, flag AS is_primed, if(flag, edited_at, NULL) AS primed_at, primed_by, notes,
    min(edited_at) OVER line AS created_at, count(*) OVER line AS changes
FROM changes
WINDOW line AS (PARTITION BY order_number, sku, vehicle_plate)
QUALIFY row_number() OVER (line ORDER BY edited_at DESC, edit_id DESC) = 1

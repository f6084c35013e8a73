SELECT row_id, coalesce(estimate, odometer, 0) AS odometer, estimate IS NOT NULL AS estimated
FROM (
    SELECT
        row_id, odometer,
        last_value(if(odometer > 0, struct_pack(odometer, created_at), NULL) IGNORE NULLS) OVER history AS anchor,
        CASE WHEN coalesce(odometer, 0) = 0 AND vehicle_license_plate IS NOT NULL
            THEN anchor['odometer'] + 100 * {whole_days(created_at - anchor['created_at'])}
        END AS estimate
    FROM {visits}
    WINDOW history AS (PARTITION BY vehicle_license_plate ORDER BY created_at, row_id)
)

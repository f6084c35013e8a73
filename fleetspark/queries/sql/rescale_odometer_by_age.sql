SELECT row_id, age AS vehicle_age, coalesce(rounded, odometer) AS odometer, rounded IS NOT NULL AS rescaled
FROM (
    SELECT
        row_id, odometer, try_cast(regexp_extract(vehicle_age, '^\d{1,4}$') AS INT) AS age,
        CASE WHEN age <= 12 THEN 5 WHEN age = 24 THEN 6 END AS allowed,
        CASE WHEN odometer >= 10 ** allowed THEN (left(odometer::VARCHAR, allowed + 1)::BIGINT + 5) // 10 END AS rounded
    FROM work_orders LEFT JOIN {vehicles} ON plate_key = {plate_key(vehicle_license_plate)}
)

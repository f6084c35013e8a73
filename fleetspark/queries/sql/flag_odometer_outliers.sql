WITH readings AS (FROM {visits} WHERE odometer >= 0), quartiles AS (
    SELECT vehicle_vin, quantile_cont(odometer, 0.25) AS q1, quantile_cont(odometer, 0.75) AS q3
    FROM readings
    GROUP BY vehicle_vin
    HAVING count(*) >= 4 AND q3 > q1
)
SELECT row_id, vehicle_vin, odometer, q1, q3, if(odometer < q1, 'low', 'high') AS side
FROM readings JOIN quartiles USING (vehicle_vin)
WHERE greatest(q1 - odometer, odometer - q3) > 3 * (q3 - q1)

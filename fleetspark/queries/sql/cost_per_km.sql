SELECT
    vehicle_plate, bike_type, {total(final_price)} AS total_cost, min(odometer) AS min_odometer,
    max(odometer) AS max_odometer, max_odometer - min_odometer AS km_traveled, count(*) AS service_count,
    total_cost::DOUBLE / km_traveled AS cost_per_km
FROM part_logs
WHERE odometer > 0 AND vehicle_plate IS NOT NULL AND bike_type IS NOT NULL
GROUP BY vehicle_plate, bike_type
HAVING km_traveled > 0

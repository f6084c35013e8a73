SELECT log_id, vehicle_plate, units, created_at, sku, item_name, odometer, final_price
FROM part_logs JOIN (
    SELECT vehicle_plate, count(vehicle_plate) AS units
    FROM part_logs
    GROUP BY ALL
    ORDER BY units DESC, vehicle_plate
    LIMIT 1
) USING (vehicle_plate)

SELECT vehicle.*, {total(final_price)}::DOUBLE AS cost
FROM {vehicles} vehicle LEFT JOIN part_logs ON plate_key = {plate_key(vehicle_plate)}
GROUP BY ALL

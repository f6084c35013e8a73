SELECT * REPLACE (if(vehicle_plate LIKE 'L %' AND upper(bike_type) = 'H1', 'GEL', customer_type) AS customer_type)
FROM $1

SELECT
    {standard_plate(plate)} AS known_plate,
    min(row_id) AS listed_at,
    last({clean(vin)} ORDER BY row_id) AS vehicle_vin,
    last({clean(bike_type)} ORDER BY row_id) AS bike_type,
    last({clean(customer_type)} ORDER BY row_id) AS customer_type
FROM assets
WHERE {clean(vin)} IS NOT NULL AND known_plate IS NOT NULL
GROUP BY ALL

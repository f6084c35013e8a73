SELECT
    {plate_key(plate)} AS plate_key,
    {clean(customer_type)} AS customer_type,
    {clean(bike_type)} AS bike_type,
    {read_time(delivery_date)}::DATE AS delivery_date,
    {clean(alt_customer_type)} AS alt_customer_type,
    {clean(alt_bike_type)} AS alt_bike_type,
    {clean(vehicle_age)} AS vehicle_age,
    {clean(status)} AS status
FROM assets
WHERE plate_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plate_key ORDER BY row_id) = 1

SELECT
    row_id, created_at, odometer,
    {clean(order_id)} AS order_id,
    {clean(vehicle_license_plate)} AS vehicle_license_plate,
    {clean(vehicle_vin)} AS vehicle_vin,
    {clean(color)} AS color,
    {clean(bike_type)} AS bike_type,
    {clean(customer_type)} AS customer_type,
    {clean(customer_name)} AS customer_name,
    {clean(driver_category)} AS driver_category,
    {clean(service_type)} AS service_type,
    {clean(service_location_name)} AS service_location_name,
    {clean(completed_by)} AS completed_by,
    {clean(customer_problems)} AS customer_problems,
    {clean(item_name)} AS item_name
FROM work_orders

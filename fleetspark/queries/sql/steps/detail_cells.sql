SELECT
    row_id, {clean(vehicle_license_plate)} AS plate, {read_time(created_at)}::DATE::VARCHAR AS service_day,
    unnest(['customer_type', 'bike_type', 'delivery_date']) AS column_name,
    unnest([{clean(line.customer_type)}, {clean(line.bike_type)}, {clean(line.delivery_date)}]) AS cell,
    unnest([asset.customer_type, asset.bike_type, asset.delivery_date::VARCHAR]) AS listed
FROM $1 line LEFT JOIN {vehicles} asset ON plate_key = {plate_key(vehicle_license_plate)}

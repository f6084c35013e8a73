WITH dated_units AS (
    SELECT unit.* REPLACE (coalesce(unit.delivery_date, asset.delivery_date) AS delivery_date)
    FROM part_logs unit LEFT JOIN {vehicles} asset ON plate_key = {plate_key(vehicle_plate)}
)
FROM {with_counters(dated_units)}

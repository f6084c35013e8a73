SELECT
    vehicle_plate, bike_type, row_number() OVER (ORDER BY cost_per_km DESC, vehicle_plate, bike_type)::INT AS position,
    cost_per_km, position <= 20 AS charted
FROM {cost_per_km}
QUALIFY position <= 100

SELECT row_id, position, order_id, vehicle_license_plate, created_at, piece, mapped_name, part_name, ignore_reason
FROM {named_pieces}
WHERE ignore_reason IS NOT NULL

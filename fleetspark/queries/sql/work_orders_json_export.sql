SELECT
    row_id,
    if(upper(customer_type) = 'EKB', 'DIRECT_USER', 'PARTNER_USER') AS customer_class,
    CASE upper(customer_type) WHEN 'EKB' THEN NULL WHEN 'GEL' THEN 'ARMADA' ELSE customer_type END AS partner_name,
    strftime(created_at, '%Y-%m-%dT%H:%M:%S.%g+07:00') AS created_text,
    json_object(
        'partner_id', NULL, 'partner_name', partner_name, 'vehicle_owner_id', NULL, 'vehicle_owner_name', NULL
    )::VARCHAR AS asset_metadata,
    json_object('batteries', [], 'vehicle', json_object('odometer', coalesce(odometer, 0)))::VARCHAR AS asset_telemetry,
    json_object(
        'customer_type', NULL, 'partner_id', NULL, 'partner_name', partner_name, 'user_type', customer_class
    )::VARCHAR AS customer_metadata,
    to_json({list_items({plain_text(coalesce(customer_problems, ''))})})::VARCHAR AS customer_problems_parsed
FROM {visits}

SELECT
    row_id, vehicle_license_plate,
    CASE
        WHEN rider IS NOT NULL THEN rider
        WHEN customer_type ILIKE '%gel%' THEN 'Driver GEL'
        WHEN customer_type ILIKE '%dax%' THEN 'Driver Partner'
        ELSE 'Direct Customer'
    END AS customer_name,
    coalesce(
        list_filter(['B2C', 'Ojexa', 'Kurivo', 'Antrio'], lambda name: contains(lower(category), lower(name)))[1],
        category
    ) AS driver_category
FROM (
    SELECT *, {nearest(customer_name)} AS rider, {nearest(driver_category)} AS category
    FROM {visits}
    WINDOW history AS (
        PARTITION BY vehicle_license_plate, if(vehicle_license_plate IS NULL, row_id, 0) ORDER BY created_at, row_id
    )
)

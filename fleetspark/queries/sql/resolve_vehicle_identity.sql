WITH known AS {known_plates}, placed AS (
    SELECT
        row_id, vehicle_license_plate AS typed, customer_name, driver_category,
        coalesce(created_at, completed_at) AS seen,
        known_plate IS NOT NULL AS is_exact,
        if(seen IS NULL, NULL, coalesce(known_plate, matched_plate)) AS found
    FROM {intake_harmonize} JOIN {intake_parse_dates} USING (row_id)
    LEFT JOIN known ON known_plate = vehicle_license_plate
    LEFT JOIN {fuzzy_match_plates} ON plate = vehicle_license_plate
), usual AS (
    SELECT customer_name, found AS usual_plate
    FROM placed
    WHERE found IS NOT NULL
    GROUP BY customer_name, found
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY count(*) DESC, found) = 1
), judged AS (
    SELECT
        row_id, typed,
        if(seen IS NULL, NULL, coalesce(found, usual_plate)) AS resolved,
        CASE
            WHEN seen IS NULL THEN 'Missing Timestamp'
            WHEN is_exact THEN 'exact'
            WHEN found IS NOT NULL THEN 'fuzzy'
            WHEN usual_plate IS NOT NULL THEN 'customer'
            WHEN if(typed IS NULL, driver_category, {nearest(driver_category)}) ILIKE '%b2c%' THEN 'b2c'
            ELSE 'Invalid/Unknown License Plate'
        END AS outcome
    FROM placed LEFT JOIN usual USING (customer_name)
    WINDOW history AS (PARTITION BY typed, seen IS NULL ORDER BY seen, row_id)
)
SELECT
    row_id, outcome, outcome IN ('exact', 'fuzzy', 'customer', 'b2c') AS accepted,
    coalesce(resolved, typed) AS vehicle_license_plate, vehicle_vin, bike_type, customer_type
FROM judged LEFT JOIN known ON known_plate = resolved

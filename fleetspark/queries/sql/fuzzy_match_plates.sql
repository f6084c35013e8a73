-- Plates have at most 10 characters, so a similarity of 0.85 leaves out at most one on either side.
WITH known AS {known_plates}, typed AS (
    SELECT vehicle_license_plate AS plate, count(*) AS submissions
    FROM {form_fields}
    WHERE length(plate) >= 4 AND plate NOT IN (SELECT known_plate FROM known)
    GROUP BY ALL
), best AS (
    SELECT plate, known_plate, vehicle_vin, 2 * length(shared) / length(plate || known_plate) AS similarity
    FROM (SELECT plate, left(plate, gap) || substr(plate, gap + 2) AS shared FROM typed, range(11) gaps(gap))
    JOIN (SELECT *, left(known_plate, gap) || substr(known_plate, gap + 2) AS shared FROM known, range(11) gaps(gap))
        USING (shared)
    WHERE similarity >= 0.85 AND abs(length(plate) - length(known_plate)) <= 1
    QUALIFY row_number() OVER (PARTITION BY plate ORDER BY similarity DESC, listed_at) = 1
)
SELECT plate, submissions, known_plate AS matched_plate, vehicle_vin, similarity
FROM typed LEFT JOIN best USING (plate)

SELECT
    source, coalesce(outcome, 'filtered') AS outcome, count(*) AS submissions,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
    count(*) FILTER (odometer = 0) AS without_odometer,
    count(*) FILTER (data_source IS NOT NULL AND item_name IS NULL) AS without_spares
FROM intake_forms LEFT JOIN {intake_harmonize} USING (row_id) LEFT JOIN {resolve_vehicle_identity} USING (row_id)
GROUP BY source, outcome

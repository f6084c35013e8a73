SELECT
    row_id,
    CASE
        WHEN service_type IN ('Interval Service', 'Regular Service', 'Warranty Claim') THEN 'Regular'
        WHEN service_type IN ('Pause Unit', 'Driver Coming (Trouble)') THEN 'Urgent'
        WHEN service_type IN ('Mechanic Visit (CS)', 'Campaign (Big Issue)') THEN 'Storing'
        WHEN service_type IN ('Walk In', 'Broken Unit') THEN 'Walk-In Maintenance'
        WHEN service_type IN ('Repo', 'Reppo') OR service_type IS NULL THEN 'Repo Maintenance'
        ELSE service_type
    END AS service_class,
    trim(regexp_replace({plain_text(translate(service_class, ',/-', '   '))}, '[^a-z0-9]+', '_', 'g'), '_')
        AS service_code
FROM {visits}

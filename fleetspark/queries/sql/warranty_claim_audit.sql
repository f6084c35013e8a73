SELECT
    service_location_name,
    regexp_replace(upper({clean(warranty_status)}), '^WARRANTY$', 'WARRANT') AS claimed,
    regexp_replace(warranty_coverage, '^WARRANTY$', 'WARRANT') AS decided,
    count(*) AS units, {total(final_price)} AS charged,
    count(*) / sum(count(*)) OVER (PARTITION BY service_location_name) AS share
FROM {decided_units}
WHERE claimed IS NOT NULL
GROUP BY service_location_name, claimed, decided
QUALIFY claimed <> decided

WITH orders AS {visits}, staff AS (
    SELECT row_id, {clean(name)} AS name, {clean(mechanic_id)} AS id, {clean(pattern)} AS pattern FROM mechanics
), spellings AS (
    SELECT completed_by, true AS found, name, id
    FROM (SELECT DISTINCT completed_by FROM orders WHERE length(completed_by) >= 3)
    -- Word boundaries here only know ASCII letters, so they are checked without accents.
    JOIN staff ON try(
        regexp_matches(completed_by, pattern, 'i')
        AND regexp_matches(strip_accents(completed_by), '\b' || strip_accents(pattern) || '\b', 'i')
    )
    QUALIFY row_number() OVER (PARTITION BY completed_by ORDER BY row_id) = 1
)
SELECT
    row_id,
    if(outsourced, 'Mechanic Workshop Partner', if(found, name, 'service advisor')) AS mechanic_name,
    if(outsourced, 'FALLBACK', if(found, id, 'FALLBACK')) AS operator_id
FROM (SELECT *, service_type = 'Official Partner Service' AS outsourced FROM orders)
LEFT JOIN spellings USING (completed_by)

SELECT
    unit.*, warranty_type, covered_for, coalesce(limit_per_year, 0) AS limit_per_year,
    if({is_partner(customer_type)}, 'PARTNER_USER', 'DIRECT_USER') AS customer_category,
    (warranty_months > 0 AND age_months > warranty_months OR warranty_km > 0 AND odometer > warranty_km) IS TRUE
        AS expired,
    {list_items(upper(covered_for))} AS entitled,
    CASE
        WHEN NOT age_known THEN 'INVALID_WARRANTY (NO_DELIVERY_DATE)'
        WHEN len(entitled) > 0 AND NOT list_has_any(entitled, ['BOTH', customer_category]) THEN 'NOT_COVERED'
        WHEN upper(warranty_type) = 'PACKAGE_SERVICE'
            THEN if(expired OR limit_per_year BETWEEN 1 AND yearly_no - 1, 'NOT_COVERED', 'PACKAGE_SERVICE')
        WHEN upper(warranty_type) = 'WARRANT' THEN if(expired, 'NOT_COVERED', 'WARRANT')
        WHEN upper(warranty_type) SIMILAR TO 'INSURANCE, ?WARRANT' THEN if(expired, 'INSURANCE', 'WARRANT')
        ELSE coalesce(upper(warranty_type), 'NOT_COVERED')
    END AS warranty_coverage
FROM $1 unit LEFT JOIN {catalog_terms} ON catalog_sku = {clean(sku)}

SELECT
    log_id,
    CASE
        WHEN regexp_matches(name, '^(front|rear) brake pad') AND if(partner, yearly_no, total_no) <= 6
            OR regexp_matches(name, '^(front|rear) tire') AND partner AND yearly_no <= 2 THEN 'PACKAGE_SERVICE'
        WHEN age_known AND age_months < warranty_months THEN 'WARRANT'
        WHEN regexp_matches(name, '^((body|side|plate number) cover|(front|rear) fender|rear mirror|frame)')
            THEN 'INSURANCE'
        ELSE 'NOT_COVERED'
    END AS warranty
FROM (SELECT *, lower({trimmed(item_name)}) AS name, {is_partner(customer_type)} AS partner FROM {counted_units})
LEFT JOIN {catalog_terms} ON catalog_sku = {clean(sku)}

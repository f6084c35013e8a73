CASE
    WHEN contains(upper(covered_for), class) AND (limit_per_year = 0 OR limit_per_year >= replacement_no)
        THEN 'PACKAGE_SERVICE'
    WHEN upper(warranty_type) IN ('WARRANT', 'WARRANTY') AND age_months < warranty_months THEN 'WARRANTY'
    WHEN upper(warranty_type) = 'INSURANCE' THEN 'INSURANCE'
    ELSE 'NOT_COVERED'
END

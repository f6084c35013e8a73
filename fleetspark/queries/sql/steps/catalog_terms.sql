SELECT
    {clean(sku)} AS catalog_sku,
    {clean(warranty_type)} AS warranty_type,
    {clean(covered_for)} AS covered_for,
    trunc({number(limit_per_year)})::BIGINT AS limit_per_year,
    trunc({number(warranty_months)})::BIGINT AS warranty_months,
    trunc({number(warranty_km)})::BIGINT AS warranty_km,
    {number(landed_price)} AS landed_price
FROM part_catalog
QUALIFY row_number() OVER (PARTITION BY catalog_sku ORDER BY row_id) = 1

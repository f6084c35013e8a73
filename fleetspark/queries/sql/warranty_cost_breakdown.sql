SELECT
    warranty_coverage, customer_category, count(*) AS units, 100 * count(*) / sum(count(*)) OVER () AS percent,
    {total(final_price)} AS charged, {total(old_price)} AS landed_cost, count(DISTINCT vehicle_plate) AS vehicles
FROM {decided_units}
GROUP BY warranty_coverage, customer_category

WITH metrics AS {tire_cohort_metrics}
SELECT
    sequence, gel.mean_km AS gel_km, gel.mean_months AS gel_months, gel.replacements AS gel_count,
    other.mean_km AS non_gel_km, other.mean_months AS non_gel_months, other.replacements AS non_gel_count
FROM (FROM metrics WHERE cohort = 'GEL') gel FULL JOIN (FROM metrics WHERE cohort = 'NON-GEL') other USING (sequence)

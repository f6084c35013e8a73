SELECT
    count(*) AS replacements, avg(life_months) AS mean_months, avg(life_km) AS mean_km, avg(final_price) AS mean_price
FROM {tire_lifetime}

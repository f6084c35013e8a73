WITH orders AS {visits}, bikes AS (
    SELECT customer_name, vehicle_license_plate AS usual_plate
    FROM orders
    GROUP BY customer_name, usual_plate
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY count(vehicle_license_plate) DESC, usual_plate) = 1
), categories AS (
    SELECT customer_name, driver_category AS usual_category
    FROM orders
    GROUP BY customer_name, usual_category
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY count(driver_category) DESC, usual_category) = 1
)
SELECT customer_name, count(*) AS visits, usual_plate, usual_category
FROM orders JOIN bikes USING (customer_name) JOIN categories USING (customer_name)
GROUP BY ALL

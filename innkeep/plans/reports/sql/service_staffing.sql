WITH counted AS (
    SELECT *,
           (SELECT count(DISTINCT customer_id) FROM service_customer
            JOIN hotel_customer USING (customer_id) WHERE service_id = s.service_id) AS customers,
           (SELECT count(DISTINCT personnel_id) FROM service_personnel
            JOIN personnel USING (personnel_id) WHERE service_id = s.service_id) AS staff
    FROM hotel_service s
)
SELECT service_id, name, customers, staff, customers * price::DECIMAL(38, 0) AS order_value,
       customers / nullif(staff, 0) AS customers_per_staff
FROM counted

SELECT name AS customer_name, status AS customer_status, count(*) AS service_orders_count
FROM reservation
JOIN (SELECT DISTINCT * FROM service_customer) USING (customer_id)
JOIN hotel_customer USING (customer_id)
JOIN person ON person_id = customer_id
GROUP BY ALL

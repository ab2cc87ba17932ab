SELECT name AS customer_name, status AS customer_status, count(*) AS service_orders_count
FROM (SELECT * FROM reservation WHERE arrival > DATE '2023-07-01')
JOIN (SELECT DISTINCT * FROM service_customer) USING (customer_id)
JOIN hotel_customer USING (customer_id)
JOIN person ON person_id = customer_id AND starts_with(contact_number, '+420')
GROUP BY ALL
ORDER BY customer_name NULLS LAST

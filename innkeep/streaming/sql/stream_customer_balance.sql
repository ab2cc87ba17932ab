WITH postings AS (
    SELECT customer_id, coalesce(total, 0)::HUGEINT + coalesce(price, 0)::HUGEINT AS due, 0 AS paid
    FROM reservation
    LEFT JOIN (SELECT DISTINCT * FROM service_customer) USING (customer_id)
    LEFT JOIN hotel_service USING (service_id)
    UNION ALL
    SELECT customer_id, 0, amount FROM payment
)
SELECT customer_id, coalesce(sum(due), 0)::DECIMAL(38, 2) AS total_due,
       coalesce(sum(paid), 0)::DECIMAL(38, 2) AS total_paid, total_due - total_paid AS balance
FROM hotel_customer LEFT JOIN postings USING (customer_id)
GROUP BY customer_id

SELECT payment_id, customer_id, amount, currency, pay_time, method, status
FROM payment
WHERE customer_id IN (
    SELECT customer_id FROM hotel_customer
    INTERSECT
    SELECT customer_id FROM payment WHERE method = 'card' AND status = 'Completed'
)

-- uses: guests, requests, create_reservations, service_eligibility, record_payments
WITH all_stays AS (
    SELECT customer_id, total, false AS is_new FROM reservation
    UNION ALL
    SELECT person_id, total, true FROM create_reservations JOIN requests USING (entry_id)
    WHERE outcome = 'accepted'
), all_orders AS (
    SELECT customer_id, service_id, false AS is_new FROM service_customer
    UNION
    SELECT customer_id, service_id, true FROM service_eligibility WHERE outcome = 'accepted'
), postings AS (
    SELECT customer_id, coalesce(total, 0)::HUGEINT + coalesce(price, 0)::HUGEINT AS due
    FROM all_stays
    LEFT JOIN all_orders USING (customer_id) LEFT JOIN hotel_service USING (service_id)
    UNION ALL BY NAME SELECT customer_id, 1 AS new_stay FROM all_stays WHERE is_new
    UNION ALL BY NAME SELECT customer_id, 1 AS new_order FROM all_orders WHERE is_new
    UNION ALL BY NAME SELECT customer_id, amount FROM payment
    UNION ALL BY NAME SELECT customer_id, amount, 1 AS new_payment FROM record_payments
                      WHERE outcome = 'accepted'
)
SELECT customer_id, count(new_stay) AS new_reservations, count(new_order) AS new_orders,
       count(new_payment) AS new_payments, coalesce(sum(due), 0)::DECIMAL(38, 2) AS total_due,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_paid, total_due - total_paid AS balance
FROM guests LEFT JOIN postings USING (customer_id)
GROUP BY customer_id

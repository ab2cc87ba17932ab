-- The billing rule for every person, with each pairing of stay and order written out.
WITH pairings AS (
    SELECT customer_id, coalesce(total, 0)::HUGEINT + coalesce(price, 0)::HUGEINT AS charge
    FROM reservation
    LEFT JOIN (SELECT DISTINCT * FROM service_customer) USING (customer_id)
    LEFT JOIN hotel_service USING (service_id)
), sums AS (
    SELECT person_id, name, surname,
           (SELECT coalesce(sum(charge), 0) FROM pairings WHERE customer_id = person_id) AS due,
           (SELECT coalesce(sum(amount), 0) FROM payment WHERE customer_id = person_id) AS paid
    FROM person
)
SELECT person_id, name, surname, due::DECIMAL(38, 2) AS total_due,
       paid::DECIMAL(38, 2) AS total_paid, total_due - total_paid AS balance
FROM sums

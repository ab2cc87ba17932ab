SELECT reservation_id, customer_id, arrival, contact_number
FROM reservation JOIN person ON person_id = customer_id
WHERE arrival > DATE '2023-07-01' AND starts_with(contact_number, '+420')

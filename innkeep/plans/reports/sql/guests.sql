-- The customers who have a person record.
SELECT * FROM hotel_customer JOIN person ON person_id = customer_id

-- uses: person_balances
SELECT customer_id, name, surname, total_due, total_paid, balance
FROM hotel_customer JOIN person_balances ON person_id = customer_id

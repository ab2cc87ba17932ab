-- uses: guests
SELECT name, surname, status, citizenship, reservation.* EXCLUDE (reservation_id, customer_id)
FROM reservation JOIN guests USING (customer_id)

-- uses: guests
SELECT name, surname, sum(total)::DOUBLE / count(total) AS average_reservation_cost,
       count(reservation_id) AS reservations_amount, max(people_amount) AS max_people
FROM reservation JOIN guests USING (customer_id)
GROUP BY ALL

-- uses: guests
SELECT name, surname, sum(amount) AS sum_of_pays
FROM payment JOIN guests USING (customer_id)
GROUP BY ALL

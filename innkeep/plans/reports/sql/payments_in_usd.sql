-- uses: guests, dollar_payments
SELECT name AS customer_name, guests.status AS customer_status, sum(dollars) AS total_payment_in_usd
FROM dollar_payments JOIN guests USING (customer_id)
GROUP BY customer_id, name, guests.status

-- uses: guests
SELECT name, surname, amount, currency, pay_time, method, payment.status
FROM payment JOIN guests USING (customer_id)
WHERE method = 'card' AND payment.status = 'Completed'

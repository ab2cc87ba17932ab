-- uses: guests
SELECT name, surname, amount, pay_time
FROM payment JOIN guests USING (customer_id)
QUALIFY bool_or(currency = 'usd') OVER (PARTITION BY customer_id)

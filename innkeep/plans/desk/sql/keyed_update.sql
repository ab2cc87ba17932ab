-- uses: typed_entries
WITH accepted AS (
    SELECT * FROM typed_entries
    WHERE verb = 'update' AND entity = 'payment' AND NOT unreadable
      AND ('amount' NOT IN named OR numbers['amount'] IS NOT NULL)
      AND ('method' NOT IN named OR texts['method'] IN ('cash', 'card'))
      AND ('status' NOT IN named OR texts['status'] IN ('Pending', 'Completed', 'Failed'))
      AND ('currency' NOT IN named OR regexp_full_match(texts['currency'], '[A-Za-z]{3}'))
)
SELECT payment_id,
       coalesce(arg_max(numbers['amount'], entry_id), amount)::DECIMAL(18, 0) AS amount,
       if(bool_or('pay_time' IN named),
          arg_max_null(times['pay_time'], entry_id) FILTER ('pay_time' IN named),
          pay_time) AS pay_time,
       coalesce(arg_max(texts['method'], entry_id), method) AS method,
       coalesce(arg_max(texts['status'], entry_id), status) AS status,
       coalesce(arg_max(texts['currency'], entry_id), currency) AS currency,
       customer_id, count(entry_id) AS updates
FROM payment LEFT JOIN accepted USING (payment_id)
GROUP BY payment_id, amount, pay_time, method, status, currency, customer_id

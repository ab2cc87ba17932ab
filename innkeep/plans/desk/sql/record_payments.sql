-- uses: typed_entries
WITH assessed AS (
    SELECT entry_id, person_id AS customer_id, numbers['amount']::DECIMAL(18, 0) AS amount,
           if(list_contains(named, 'pay_time'), times['pay_time'], entered_at) AS pay_time,
           texts['method'] AS method, texts['status'] AS status, texts['currency'] AS currency,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN (person_id IS NOT NULL AND amount IS NOT NULL AND method IN ('cash', 'card')
                      AND status IN ('Pending', 'Completed', 'Failed')
                      AND regexp_full_match(currency, '[A-Za-z]{3}')) IS NOT TRUE THEN 'invalid'
                WHEN person_id IN (SELECT c.customer_id FROM hotel_customer c) THEN 'accepted'
                ELSE 'missing_parent' END AS outcome
    FROM typed_entries WHERE verb = 'insert' AND entity = 'payment'
)
SELECT entry_id, customer_id, outcome, added.* EXCLUDE entry_id
FROM assessed LEFT JOIN (
    SELECT (SELECT coalesce(max(payment_id), 0) FROM payment)
           + row_number() OVER (ORDER BY entry_id) AS payment_id, * EXCLUDE (outcome, customer_id)
    FROM assessed WHERE outcome = 'accepted'
) added USING (entry_id)

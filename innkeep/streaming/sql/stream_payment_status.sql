-- uses: typed_entries
SELECT payment_id, payment.status AS stored_status, arg_max(texts['status'], entry_id) AS status,
       max(entry_id) AS last_entry_id
FROM typed_entries JOIN payment USING (payment_id)
WHERE verb = 'update' AND entity = 'payment'
  AND texts['status'] IN ('Pending', 'Completed', 'Failed')
GROUP BY payment_id, payment.status

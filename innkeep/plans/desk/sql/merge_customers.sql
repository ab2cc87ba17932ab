-- uses: typed_entries, register_customers
WITH customers AS (
    SELECT *, NULL AS since FROM hotel_customer
    UNION ALL
    SELECT customer_id, pas_number, status, citizenship, entry_id
    FROM register_customers WHERE outcome = 'accepted'
), changes AS (
    SELECT * FROM typed_entries
    WHERE verb = 'update' AND entity = 'hotel_customer' AND NOT unreadable
      AND ('pas_number' NOT IN named OR numbers['pas_number'] BETWEEN 100000000 AND 999999999)
      AND ('citizenship' NOT IN named OR regexp_full_match(texts['citizenship'], '[A-Za-z]{2}'))
      AND coalesce(texts['status'], 'VIP') IN ('VIP', 'Basic', 'Regular')
)
SELECT customer_id,
       coalesce(arg_max(numbers['pas_number'], entry_id), pas_number) AS pas_number,
       if(bool_or('status' IN named),
          arg_max_null(texts['status'], entry_id) FILTER ('status' IN named), status) AS status,
       coalesce(arg_max(texts['citizenship'], entry_id), citizenship) AS citizenship,
       coalesce(max(entry_id), since) AS last_entry_id
FROM customers LEFT JOIN changes ON person_id = customer_id AND coalesce(entry_id > since, true)
GROUP BY customer_id, pas_number, status, citizenship, since

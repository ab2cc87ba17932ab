-- uses: typed_entries
WITH given AS (
    SELECT entry_id, person_id AS customer_id, times['arrival']::DATE AS arrival,
           times['departure']::DATE AS departure, numbers['total']::DECIMAL(18, 0) AS total,
           numbers['people_amount']::INTEGER AS people_amount, unreadable
    FROM typed_entries WHERE verb = 'insert' AND entity = 'reservation'
), assessed AS (
    SELECT * EXCLUDE unreadable,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN customer_id IS NULL OR total IS NULL OR people_amount IS NULL
                     OR (arrival <= departure) IS NOT TRUE THEN 'invalid'
                WHEN customer_id IN (SELECT customer_id FROM hotel_customer) THEN 'accepted'
                ELSE 'missing_parent' END AS outcome
    FROM given
)
SELECT entry_id, customer_id, outcome, added.* EXCLUDE entry_id
FROM assessed LEFT JOIN (
    SELECT (SELECT coalesce(max(reservation_id), 0) FROM reservation)
           + row_number() OVER (ORDER BY entry_id) AS reservation_id,
           * EXCLUDE (outcome, customer_id)
    FROM assessed WHERE outcome = 'accepted'
) added USING (entry_id)

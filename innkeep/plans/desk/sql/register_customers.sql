-- uses: typed_entries
WITH screened AS (
    SELECT entry_id, person_id AS customer_id, numbers['pas_number'] AS pas_number,
           if(list_contains(named, 'status'), texts['status'], 'Basic') AS status,
           texts['citizenship'] AS citizenship,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN (person_id IS NOT NULL AND pas_number BETWEEN 100000000 AND 999999999
                      AND regexp_full_match(citizenship, '[A-Za-z]{2}')
                      AND coalesce(status, 'VIP') IN ('VIP', 'Basic', 'Regular')) IS NOT TRUE
                     THEN 'invalid'
                WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'missing_parent'
                WHEN person_id IN (SELECT c.customer_id FROM hotel_customer c) THEN 'duplicate'
           END AS fault
    FROM typed_entries WHERE verb = 'insert' AND entity = 'hotel_customer'
), assessed AS (
    SELECT *, fault IS NULL
              AND entry_id = min(entry_id) OVER (PARTITION BY customer_id, fault) AS ok
    FROM screened
)
SELECT entry_id, customer_id, coalesce(fault, if(ok, 'accepted', 'duplicate')) AS outcome,
       if(ok, pas_number, NULL) AS pas_number, if(ok, status, NULL) AS status,
       if(ok, citizenship, NULL) AS citizenship
FROM assessed

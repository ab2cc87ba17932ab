WITH deletes AS (SELECT DISTINCT * FROM desk_log WHERE verb = 'delete'),
assessed AS (
    SELECT entry_id, person_id,
           CASE WHEN (person_id IN (SELECT person_id FROM person)) IS NOT TRUE THEN 'not_found'
                WHEN person_id IN (SELECT customer_id FROM hotel_customer) AND NOT EXISTS (
                         SELECT 1 FROM deletes d WHERE d.entity = 'hotel_customer'
                         AND d.person_id = e.person_id AND d.entry_id < e.entry_id)
                     THEN 'blocked_customer'
                WHEN person_id IN (SELECT personnel_id FROM personnel) AND NOT EXISTS (
                         SELECT 1 FROM deletes d WHERE d.entity = 'personnel'
                         AND d.person_id = e.person_id AND d.entry_id < e.entry_id)
                     THEN 'blocked_personnel'
           END AS fault
    FROM deletes e WHERE entity = 'person'
)
SELECT entry_id, person_id,
       coalesce(fault, if(entry_id = min(entry_id) OVER (PARTITION BY person_id, fault),
                          'deleted', 'not_found')) AS outcome
FROM assessed

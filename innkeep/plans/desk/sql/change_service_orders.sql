WITH RECURSIVE steps AS MATERIALIZED (
    SELECT entry_id, person_id, e.service_id AS old_id, new_service_id AS new_id,
           row_number() OVER (PARTITION BY person_id ORDER BY entry_id) AS turn,
           CASE WHEN customer_id IS NULL OR s.service_id IS NULL THEN 'missing_parent'
                WHEN nullif(status, '') <> nullif(required_status, '') THEN 'status_mismatch'
           END AS fault
    FROM (SELECT DISTINCT * FROM desk_log WHERE verb = 'update' AND entity = 'service_customer') e
    LEFT JOIN hotel_customer ON customer_id = person_id
    LEFT JOIN hotel_service s ON s.service_id = new_service_id
), states(person_id, turn, held) AS (
    SELECT customer_id, 1::BIGINT, list(DISTINCT service_id) FROM service_customer GROUP BY ALL
    UNION ALL
    SELECT person_id, turn + 1,
           if(fault IS NULL AND old_id IN held AND new_id NOT IN held,
              [if(id = old_id, new_id, id) FOR id IN held], held)
    FROM states JOIN steps USING (person_id, turn)
)
SELECT entry_id,
       CASE WHEN (old_id IN held) IS NOT TRUE THEN 'not_found'
            WHEN fault IS NOT NULL THEN fault
            WHEN new_id <> old_id AND new_id IN held THEN 'duplicate'
            ELSE 'accepted' END AS outcome,
       coalesce(length(held), 0) AS orders_after
FROM steps LEFT JOIN states USING (person_id, turn)

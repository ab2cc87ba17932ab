SELECT DISTINCT entry_id, e.service_id, person_id AS customer_id,
       CASE WHEN c.customer_id IS NULL OR s.service_id IS NULL THEN 'missing_parent'
            WHEN nullif(status, '') <> nullif(required_status, '') THEN 'status_mismatch'
            ELSE 'eligible' END AS outcome
FROM desk_log e
LEFT JOIN hotel_customer c ON c.customer_id = person_id
LEFT JOIN hotel_service s ON s.service_id = e.service_id
WHERE verb = 'insert' AND entity = 'service_customer'

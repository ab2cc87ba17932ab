SELECT entry_id, service_id, person_id AS personnel_id,
       CASE WHEN service_id IS NULL OR person_id IS NULL THEN 'invalid'
            WHEN service_id NOT IN (SELECT service_id FROM hotel_service)
                 OR person_id NOT IN (SELECT s.personnel_id FROM personnel s) THEN 'missing_parent'
            WHEN EXISTS (SELECT 1 FROM service_personnel l
                         WHERE l.service_id = e.service_id AND l.personnel_id = person_id)
                 OR entry_id > min(entry_id) OVER (PARTITION BY service_id, person_id)
                 THEN 'duplicate'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT * FROM desk_log WHERE verb = 'insert' AND entity = 'service_personnel') e

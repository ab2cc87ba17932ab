SELECT person_id, name, surname,
       CASE WHEN customer_id IS NULL THEN if(personnel_id IS NULL, 'neither', 'staff')
            ELSE if(personnel_id IS NULL, 'customer', 'both') END AS person_role,
       status AS customer_status, job_title, access_level
FROM person
LEFT JOIN hotel_customer ON customer_id = person_id
LEFT JOIN personnel ON personnel_id = person_id

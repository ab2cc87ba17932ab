SELECT personnel_id, person.name, surname, job_title, service_id, s.name AS service_name
FROM (SELECT DISTINCT * FROM service_personnel)
JOIN hotel_service s USING (service_id)
JOIN personnel USING (personnel_id)
JOIN person ON person_id = personnel_id

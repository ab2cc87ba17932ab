SELECT name, surname, job_title FROM personnel JOIN person ON person_id = personnel_id

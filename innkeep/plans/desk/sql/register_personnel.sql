-- uses: typed_entries
WITH screened AS (
    SELECT entry_id, person_id AS personnel_id, texts['job_title'] AS job_title,
           if(list_contains(named, 'access_level'), texts['access_level'], 'LOW') AS access_level,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN (person_id IS NOT NULL
                      AND job_title IN ('Receptionist', 'Cleaner', 'Cook', 'Guard', 'Bellboy')
                      AND coalesce(access_level, 'LOW') IN ('LOW', 'MEDIUM', 'HIGH')) IS NOT TRUE
                     THEN 'invalid'
                WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'missing_parent'
                WHEN person_id IN (SELECT s.personnel_id FROM personnel s) THEN 'duplicate'
           END AS fault
    FROM typed_entries WHERE verb = 'insert' AND entity = 'personnel'
), assessed AS (
    SELECT *, fault IS NULL
              AND entry_id = min(entry_id) OVER (PARTITION BY personnel_id, fault) AS ok
    FROM screened
)
SELECT entry_id, personnel_id, coalesce(fault, if(ok, 'accepted', 'duplicate')) AS outcome,
       if(ok, job_title, NULL) AS job_title, if(ok, access_level, NULL) AS access_level
FROM assessed

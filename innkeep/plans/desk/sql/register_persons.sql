-- uses: typed_entries
WITH assessed AS (
    SELECT entry_id, texts['name'] AS name, texts['surname'] AS surname,
           texts['contact_number'] AS contact_number, numbers['age']::INTEGER AS age,
           texts['gender'] AS gender, times['date_of_birth']::DATE AS date_of_birth,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN length(name) <= 20 AND length(surname) <= 30 AND age >= 18
                     AND regexp_full_match(contact_number, '\+[0-9]{12}')
                     AND gender IN ('male', 'female', 'another') AND date_of_birth IS NOT NULL
                     THEN 'accepted'
                ELSE 'invalid' END AS outcome
    FROM typed_entries WHERE verb = 'insert' AND entity = 'person'
)
SELECT entry_id, outcome, added.* EXCLUDE entry_id
FROM assessed LEFT JOIN (
    SELECT (SELECT coalesce(max(person_id), 0) FROM person)
           + row_number() OVER (ORDER BY entry_id) AS person_id, * EXCLUDE outcome
    FROM assessed WHERE outcome = 'accepted'
) added USING (entry_id)

-- uses: guests
WITH RECURSIVE ties AS MATERIALIZED (
    SELECT a.person_id AS a, b.person_id AS b
    FROM person a JOIN person b USING (contact_number, date_of_birth)
    WHERE regexp_full_match(contact_number, '\+[0-9]{12}')
    UNION
    SELECT a.person_id, b.person_id
    FROM guests a JOIN guests b USING (pas_number)
    WHERE pas_number BETWEEN 100000000 AND 999999999
      AND lower(a.citizenship) = lower(b.citizenship)
      AND regexp_full_match(a.citizenship || b.citizenship, '[A-Za-z]{4}')
), reached(person_id, other) AS (
    SELECT person_id, person_id FROM person
    UNION
    SELECT person_id, b FROM reached JOIN ties ON a = other
)
SELECT person_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY person_id

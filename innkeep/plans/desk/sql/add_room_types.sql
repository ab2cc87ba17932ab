-- uses: typed_entries
WITH assessed AS (
    SELECT entry_id, texts['name'] AS name, numbers['capacity']::INTEGER AS capacity,
           if('pet_friendly' IN named, numbers['pet_friendly'], 0)::INTEGER AS pet_friendly,
           if('smoke_friendly' IN named, numbers['smoke_friendly'], 0)::INTEGER AS smoke_friendly,
           texts['description'] AS description,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN length(name) <= 20 AND length(coalesce(description, '')) <= 100
                     AND list_count([capacity, pet_friendly, smoke_friendly]) = 3 THEN 'accepted'
                ELSE 'invalid' END AS outcome
    FROM typed_entries WHERE verb = 'insert' AND entity = 'room_type'
)
SELECT entry_id, outcome, added.* EXCLUDE entry_id
FROM assessed LEFT JOIN (
    SELECT (SELECT coalesce(max(type_id), 0) FROM room_type)
           + row_number() OVER (ORDER BY entry_id) AS type_id, * EXCLUDE outcome
    FROM assessed WHERE outcome = 'accepted'
) added USING (entry_id)

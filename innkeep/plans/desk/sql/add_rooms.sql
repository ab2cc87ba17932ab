-- uses: typed_entries
WITH screened AS (
    SELECT entry_id, room_number, numbers['floor']::INTEGER AS floor,
           numbers['cost']::DECIMAL(18, 0) AS cost, texts['description'] AS description, type_id,
           if(list_contains(named, 'is_reserved'), numbers['is_reserved'], 0)::INTEGER AS flag,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN (room_number >= 100 AND floor BETWEEN 0 AND 9 AND cost IS NOT NULL
                      AND flag IN (0, 1) AND type_id IS NOT NULL
                      AND length(coalesce(description, '')) <= 100) IS NOT TRUE THEN 'invalid'
                WHEN type_id NOT IN (SELECT type_id FROM room_type) THEN 'missing_parent'
                WHEN room_number IN (SELECT room_number FROM room) THEN 'duplicate'
           END AS fault
    FROM typed_entries WHERE verb = 'insert' AND entity = 'room'
), assessed AS (
    SELECT *, fault IS NULL
              AND entry_id = min(entry_id) OVER (PARTITION BY room_number, fault) AS ok
    FROM screened
)
SELECT entry_id, room_number, coalesce(fault, if(ok, 'accepted', 'duplicate')) AS outcome,
       if(ok, floor, NULL) AS floor, if(ok, cost, NULL) AS cost, if(ok, flag, NULL) AS is_reserved,
       if(ok, description, NULL) AS description, if(ok, type_id, NULL) AS room_type_id
FROM assessed

-- uses: typed_entries
WITH assessed AS (
    SELECT entry_id, texts['name'] AS name, numbers['price']::DECIMAL(18, 0) AS price,
           if('required_status' IN named, texts['required_status'], 'Basic') AS required_status,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN name IN ('Room Cleaning', 'Breakfast', 'Spa Access', 'Gym Access', 'Wi-Fi')
                     AND coalesce(required_status, 'VIP') IN ('VIP', 'Basic', 'Regular')
                     AND price IS NOT NULL THEN 'accepted'
                ELSE 'invalid' END AS outcome
    FROM typed_entries WHERE verb = 'insert' AND entity = 'hotel_service'
)
SELECT entry_id, outcome, added.* EXCLUDE entry_id
FROM assessed LEFT JOIN (
    SELECT (SELECT coalesce(max(service_id), 0) FROM hotel_service)
           + row_number() OVER (ORDER BY entry_id) AS service_id, * EXCLUDE outcome
    FROM assessed WHERE outcome = 'accepted'
) added USING (entry_id)

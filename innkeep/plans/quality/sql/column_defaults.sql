-- uses: typed_entries
SELECT entry_id, entity, column_name, NOT list_contains(named, column_name) AS defaulted,
       CASE WHEN NOT defaulted THEN texts[column_name]
            WHEN column_name = 'pay_time' THEN strftime(entered_at, '%Y-%m-%d %H:%M:%S')
            ELSE default_text END AS value_text
FROM typed_entries
JOIN (VALUES ('hotel_customer', 'status', 'Basic'), ('personnel', 'access_level', 'LOW'),
             ('room_type', 'pet_friendly', '0'), ('room_type', 'smoke_friendly', '0'),
             ('room_type', 'description', NULL), ('room', 'is_reserved', '0'),
             ('room', 'description', NULL), ('hotel_service', 'required_status', 'Basic'),
             ('payment', 'pay_time', NULL)) d(entity, column_name, default_text) USING (entity)
WHERE verb = 'insert' AND readable

-- uses: stored_values
SELECT table_name, row_id, column_name, length(value)::INTEGER AS text_length, max_length
FROM stored_values
JOIN (VALUES ('person', 'name', 20), ('person', 'surname', 30), ('person', 'contact_number', 13),
             ('person', 'gender', 8),
             ('hotel_customer', 'status', 10), ('hotel_customer', 'citizenship', 2),
             ('personnel', 'job_title', 20), ('personnel', 'access_level', 20),
             ('room_type', 'name', 20), ('room_type', 'description', 100),
             ('room', 'description', 100),
             ('hotel_service', 'name', 20), ('hotel_service', 'required_status', 10),
             ('payment', 'method', 4), ('payment', 'status', 10), ('payment', 'currency', 3)
     ) limits(table_name, column_name, max_length) USING (table_name, column_name)
WHERE length(value) > max_length

-- uses: stored_values
SELECT table_name, row_id, column_name, value AS bad_value
FROM stored_values
JOIN (VALUES ('person', 'gender', ['male', 'female', 'another']),
             ('hotel_customer', 'status', ['VIP', 'Basic', 'Regular']),
             ('personnel', 'job_title', ['Receptionist', 'Cleaner', 'Cook', 'Guard', 'Bellboy']),
             ('personnel', 'access_level', ['LOW', 'MEDIUM', 'HIGH']),
             ('room', 'is_reserved', ['0', '1']),
             ('hotel_service', 'name',
              ['Room Cleaning', 'Breakfast', 'Spa Access', 'Gym Access', 'Wi-Fi']),
             ('hotel_service', 'required_status', ['VIP', 'Basic', 'Regular']),
             ('payment', 'method', ['cash', 'card']),
             ('payment', 'status', ['Pending', 'Completed', 'Failed'])
     ) lists(table_name, column_name, allowed) USING (table_name, column_name)
WHERE value <> '' AND NOT list_contains(allowed, value)

SELECT 'person' AS table_name, person_id AS row_id, 'contact_number' AS column_name,
       contact_number AS bad_value
FROM person WHERE NOT regexp_full_match(nullif(contact_number, ''), '\+[0-9]{12}')
UNION ALL
SELECT 'hotel_customer', customer_id, 'pas_number', pas_number::TEXT
FROM hotel_customer WHERE pas_number NOT BETWEEN 100000000 AND 999999999
UNION ALL
SELECT 'hotel_customer', customer_id, 'citizenship', citizenship
FROM hotel_customer WHERE NOT regexp_full_match(nullif(citizenship, ''), '[A-Za-z]{2}')
UNION ALL
SELECT 'room', room_number, 'room_number', room_number::TEXT FROM room WHERE room_number < 100
UNION ALL
SELECT 'payment', payment_id, 'currency', currency
FROM payment WHERE NOT regexp_matches(nullif(currency, ''), '^[A-Za-z]{3}')

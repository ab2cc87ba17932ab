-- Every value of the record tables that have a single key, as text.
SELECT 'person' AS table_name, * FROM (SELECT person_id AS row_id, COLUMNS(*)::TEXT FROM person)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'hotel_customer', * FROM (SELECT customer_id AS row_id, COLUMNS(*)::TEXT FROM hotel_customer)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'personnel', * FROM (SELECT personnel_id AS row_id, COLUMNS(*)::TEXT FROM personnel)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'room_type', * FROM (SELECT type_id AS row_id, COLUMNS(*)::TEXT FROM room_type)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'room', * FROM (SELECT room_number AS row_id, COLUMNS(*)::TEXT FROM room)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'hotel_service', * FROM (SELECT service_id AS row_id, COLUMNS(*)::TEXT FROM hotel_service)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'reservation', * FROM (SELECT reservation_id AS row_id, COLUMNS(*)::TEXT FROM reservation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'payment', * FROM (SELECT payment_id AS row_id, COLUMNS(*)::TEXT FROM payment)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))

WITH orphans(table_name, column_name, missing_id) AS (
    SELECT 'hotel_customer', 'customer_id', customer_id
    FROM hotel_customer ANTI JOIN person ON customer_id = person_id
    UNION ALL SELECT 'personnel', 'personnel_id', personnel_id
    FROM personnel ANTI JOIN person ON personnel_id = person_id
    UNION ALL SELECT 'room', 'room_type_id', room_type_id
    FROM room ANTI JOIN room_type ON room_type_id = type_id
    UNION ALL SELECT 'payment', 'customer_id', customer_id
    FROM payment ANTI JOIN hotel_customer USING (customer_id)
    UNION ALL SELECT 'reservation', 'customer_id', customer_id
    FROM reservation ANTI JOIN hotel_customer USING (customer_id)
    UNION ALL SELECT 'service_customer', 'customer_id', customer_id
    FROM service_customer ANTI JOIN hotel_customer USING (customer_id)
    UNION ALL SELECT 'service_customer', 'service_id', service_id
    FROM service_customer ANTI JOIN hotel_service USING (service_id)
    UNION ALL SELECT 'service_personnel', 'service_id', service_id
    FROM service_personnel ANTI JOIN hotel_service USING (service_id)
    UNION ALL SELECT 'service_personnel', 'personnel_id', personnel_id
    FROM service_personnel ANTI JOIN personnel USING (personnel_id)
    UNION ALL SELECT 'reservation_room', 'reservation_id', reservation_id
    FROM reservation_room ANTI JOIN reservation USING (reservation_id)
    UNION ALL SELECT 'reservation_room', 'room_id', room_id
    FROM reservation_room ANTI JOIN room ON room_id = room_number
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL

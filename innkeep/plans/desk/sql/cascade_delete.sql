WITH deletes AS (SELECT * FROM desk_log WHERE verb = 'delete'),
customers AS (
    SELECT customer_id FROM hotel_customer
    SEMI JOIN deletes ON entity = 'hotel_customer' AND person_id = customer_id
), staff AS (
    SELECT personnel_id FROM personnel
    SEMI JOIN deletes ON entity = 'personnel' AND person_id = personnel_id
), services AS (
    SELECT service_id FROM hotel_service
    INTERSECT SELECT service_id FROM deletes WHERE entity = 'hotel_service'
), rooms AS (
    SELECT room_number FROM room INTERSECT SELECT room_number FROM deletes WHERE entity = 'room'
), cancelled AS (
    SELECT reservation_id FROM reservation
    INTERSECT SELECT reservation_id FROM deletes WHERE entity = 'reservation'
), stays AS (
    SELECT reservation_id FROM reservation JOIN customers USING (customer_id)
    UNION SELECT * FROM cancelled
)
SELECT 'hotel_customer' AS table_name, customer_id AS key1, NULL AS key2, true AS requested
FROM customers
UNION SELECT 'personnel', personnel_id, NULL, true FROM staff
UNION SELECT 'hotel_service', service_id, NULL, true FROM services
UNION SELECT 'room', room_number, NULL, true FROM rooms
UNION SELECT 'reservation', reservation_id, NULL, reservation_id IN (FROM cancelled) FROM stays
UNION SELECT 'payment', payment_id, NULL, false FROM payment JOIN customers USING (customer_id)
UNION SELECT 'service_customer', service_id, customer_id, false FROM service_customer
      WHERE service_id IN (FROM services) OR customer_id IN (FROM customers)
UNION SELECT 'service_personnel', service_id, personnel_id, false FROM service_personnel
      WHERE service_id IN (FROM services) OR personnel_id IN (FROM staff)
UNION SELECT 'reservation_room', reservation_id, room_id, false FROM reservation_room
      WHERE reservation_id IN (FROM stays) OR room_id IN (FROM rooms)

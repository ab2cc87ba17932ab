WITH inserts AS (SELECT DISTINCT * FROM desk_log WHERE verb = 'insert'),
claims(table_name, key1, key2, entry_id) AS (
    SELECT 'hotel_customer', customer_id, NULL, NULL FROM hotel_customer
    UNION ALL SELECT 'personnel', personnel_id, NULL, NULL FROM personnel
    UNION ALL SELECT 'room', room_number, NULL, NULL FROM room
    UNION ALL SELECT 'service_customer', service_id, customer_id, NULL FROM service_customer
    UNION ALL SELECT 'service_personnel', service_id, personnel_id, NULL FROM service_personnel
    UNION ALL SELECT 'reservation_room', reservation_id, room_id, NULL FROM reservation_room
    UNION ALL SELECT entity, person_id, NULL, entry_id FROM inserts
              WHERE entity IN ('hotel_customer', 'personnel')
    UNION ALL SELECT entity, room_number, NULL, entry_id FROM inserts WHERE entity = 'room'
    UNION ALL SELECT entity, service_id, person_id, entry_id FROM inserts
              WHERE entity IN ('service_customer', 'service_personnel') AND person_id IS NOT NULL
    UNION ALL SELECT entity, reservation_id, room_number, entry_id FROM inserts
              WHERE entity = 'reservation_room' AND room_number IS NOT NULL
)
SELECT table_name, key1, key2, count(*) - count(entry_id) AS stored_rows,
       count(entry_id) AS log_entries, min(entry_id) AS first_entry_id
FROM claims WHERE key1 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

-- uses: check_not_null, check_text_length, check_domain, check_format, check_range
-- The outcome of every raw row in a validated load, by table and key.
WITH faults AS MATERIALIZED (
    SELECT table_name, row_id FROM check_not_null
    UNION SELECT table_name, row_id FROM check_text_length
    UNION SELECT table_name, row_id FROM check_domain
    UNION SELECT table_name, row_id FROM check_format
    UNION SELECT table_name, row_id FROM check_range
), records(table_name, row_id, parent, parent_id) AS (
    SELECT 'person', person_id, NULL, NULL FROM person
    UNION ALL SELECT 'room_type', type_id, NULL, NULL FROM room_type
    UNION ALL SELECT 'hotel_service', service_id, NULL, NULL FROM hotel_service
    UNION ALL SELECT 'hotel_customer', customer_id, 'person', customer_id FROM hotel_customer
    UNION ALL SELECT 'personnel', personnel_id, 'person', personnel_id FROM personnel
    UNION ALL SELECT 'room', room_number, 'room_type', room_type_id FROM room
    UNION ALL SELECT 'reservation', reservation_id, 'hotel_customer', customer_id FROM reservation
    UNION ALL SELECT 'payment', payment_id, 'hotel_customer', customer_id FROM payment
), sound AS MATERIALIZED (SELECT * FROM records ANTI JOIN faults USING (table_name, row_id)),
assessed AS MATERIALIZED (
    SELECT r.table_name, r.row_id,
           if(r.parent IS NULL OR (p.row_id IS NOT NULL AND p.parent IS NULL)
              OR grand.row_id IS NOT NULL, 'accepted', 'missing_parent') AS outcome
    FROM sound r
    LEFT JOIN sound p ON p.table_name = r.parent AND p.row_id = r.parent_id
    LEFT JOIN sound grand ON grand.table_name = p.parent AND grand.row_id = p.parent_id
), links(table_name, parent1, key1, parent2, key2, mismatch) AS (
    SELECT 'service_customer', 'hotel_service', service_id, 'hotel_customer', customer_id,
           nullif(status, '') <> nullif(required_status, '')
    FROM service_customer
    LEFT JOIN hotel_service USING (service_id) LEFT JOIN hotel_customer USING (customer_id)
    UNION ALL SELECT 'service_personnel', 'hotel_service', service_id, 'personnel', personnel_id,
                     false FROM service_personnel
    UNION ALL SELECT 'reservation_room', 'reservation', reservation_id, 'room', room_id,
                     false FROM reservation_room
)
SELECT table_name, row_id AS key1, NULL AS key2, outcome FROM assessed
UNION ALL
SELECT table_name, row_id, NULL, 'invalid' FROM faults
UNION ALL
SELECT l.table_name, key1, key2,
       CASE WHEN a.outcome IS DISTINCT FROM 'accepted' OR b.outcome IS DISTINCT FROM 'accepted'
                 THEN 'missing_parent'
            WHEN mismatch THEN 'status_mismatch'
            WHEN row_number() OVER (PARTITION BY l.table_name, key1, key2) > 1 THEN 'duplicate'
            ELSE 'accepted' END
FROM links l
LEFT JOIN assessed a ON a.table_name = parent1 AND a.row_id = key1
LEFT JOIN assessed b ON b.table_name = parent2 AND b.row_id = key2

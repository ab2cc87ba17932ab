SELECT 'person' AS table_name, person_id AS row_id, 'min_age' AS rule_name,
       18 - age::BIGINT AS excess
FROM person WHERE age < 18
UNION ALL
SELECT 'room', room_number, 'floor_range', if(floor < 0, -floor::BIGINT, floor - 9)
FROM room WHERE floor NOT BETWEEN 0 AND 9
UNION ALL
SELECT 'reservation', reservation_id, 'date_order', arrival - departure
FROM reservation WHERE arrival > departure

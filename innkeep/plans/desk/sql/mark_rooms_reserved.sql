WITH links AS (
    SELECT reservation_id, room_id FROM reservation_room
    UNION ALL
    SELECT reservation_id, room_number FROM desk_log
    WHERE verb = 'insert' AND entity = 'reservation_room'
)
SELECT room_number, is_reserved AS was_reserved,
       if(room_number IN (SELECT room_id FROM links JOIN reservation USING (reservation_id)),
          1, is_reserved) AS is_reserved
FROM room

SELECT room_number, if(first_entry_id IS NULL, is_reserved, 1) AS is_reserved, first_entry_id
FROM room LEFT JOIN (
    SELECT room_number, min(entry_id) AS first_entry_id
    FROM desk_log SEMI JOIN reservation USING (reservation_id)
    WHERE verb = 'insert' AND entity = 'reservation_room'
    GROUP BY room_number
) USING (room_number)

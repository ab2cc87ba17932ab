WITH assessed AS (
    SELECT entry_id, reservation_id, room_number,
           CASE WHEN reservation_id IS NULL OR room_number IS NULL THEN 'invalid'
                WHEN reservation_id NOT IN (SELECT reservation_id FROM reservation)
                     OR room_number NOT IN (SELECT room_number FROM room) THEN 'missing_parent'
                WHEN EXISTS (SELECT 1 FROM reservation_room l
                             WHERE l.reservation_id = e.reservation_id AND room_id = room_number)
                     OR entry_id > min(entry_id) OVER (PARTITION BY reservation_id, room_number)
                     THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT * FROM desk_log WHERE verb = 'insert' AND entity = 'reservation_room') e
)
SELECT assessed.*,
       outcome = 'accepted' AND is_reserved IS DISTINCT FROM 1
       AND entry_id = min(entry_id) OVER (PARTITION BY room_number, outcome) AS newly_flagged
FROM assessed LEFT JOIN room USING (room_number)

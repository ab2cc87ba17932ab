WITH RECURSIVE steps AS MATERIALIZED (
    SELECT reservation_id, room_number AS old_id, new_room_number AS new_id,
           row_number() OVER (PARTITION BY reservation_id ORDER BY entry_id) AS turn
    FROM (SELECT DISTINCT * FROM desk_log WHERE verb = 'update' AND entity = 'reservation_room')
    WHERE new_room_number IN (SELECT room_number FROM room)
), states(reservation_id, turn, room_id, original_room_id, moves) AS (
    SELECT DISTINCT reservation_id, 1::BIGINT, room_id, room_id, 0::BIGINT FROM reservation_room
    UNION ALL
    SELECT reservation_id, turn + 1, if(moved, new_id, room_id), original_room_id,
           moves + if(moved, 1, 0)
    FROM (
        SELECT *, room_id = old_id AND NOT bool_or(room_id = new_id AND new_id <> old_id)
                                           OVER (PARTITION BY reservation_id) AS moved
        FROM states JOIN steps USING (reservation_id, turn)
    )
)
SELECT reservation_id, room_id, original_room_id, moves
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY reservation_id)

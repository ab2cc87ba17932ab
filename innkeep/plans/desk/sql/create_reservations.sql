-- uses: requests, stays
WITH RECURSIVE screened AS MATERIALIZED (
    SELECT r.*, (departure - arrival) * cost::DECIMAL(38, 0) AS price,
           CASE WHEN type_id IS NULL THEN 'unknown_room'
                WHEN people_amount > capacity THEN 'over_capacity'
                WHEN is_reserved IS DISTINCT FROM 1 THEN 'ignored'
                WHEN EXISTS (SELECT 1 FROM stays s WHERE room_id = r.room_number
                             AND (r.arrival BETWEEN s.arrival AND s.departure
                                  OR r.departure BETWEEN s.arrival AND s.departure)) THEN 'conflict'
           END AS room_fault,
           CASE WHEN price IS NULL OR people_amount IS NULL OR arrival > departure
                     OR c.customer_id IS NULL THEN 'invalid_row'
                WHEN EXISTS (SELECT 1 FROM reservation s WHERE s.customer_id = person_id
                             AND s.arrival = r.arrival AND s.departure = r.departure)
                     THEN 'duplicate_stay'
           END AS own_fault
    FROM requests r
    LEFT JOIN room USING (room_number)
    LEFT JOIN room_type ON type_id = room_type_id
    LEFT JOIN hotel_customer c ON c.customer_id = person_id
), candidates AS (SELECT * FROM screened WHERE room_fault IS NULL AND own_fault IS NULL),
blocks AS MATERIALIZED (
    SELECT a.entry_id AS blocker, b.entry_id, true AS by_room
    FROM candidates a JOIN screened b USING (room_number)
    WHERE a.entry_id < b.entry_id AND (b.arrival BETWEEN a.arrival AND a.departure
                                       OR b.departure BETWEEN a.arrival AND a.departure)
    UNION ALL
    SELECT a.entry_id, b.entry_id, false
    FROM candidates a JOIN screened b USING (person_id, arrival, departure)
    WHERE a.entry_id < b.entry_id
), waiting(entry_id, pass) AS (
    -- In each pass, those whom nobody waiting can block are granted, and take their victims along.
    SELECT entry_id, 0 FROM candidates
    UNION ALL (
        WITH contested AS (
            SELECT * FROM blocks
            WHERE blocker IN (SELECT entry_id FROM waiting)
              AND entry_id IN (SELECT entry_id FROM waiting)
        )
        SELECT entry_id, pass + 1 FROM contested JOIN waiting USING (entry_id)
        GROUP BY entry_id, pass
        HAVING bool_and(blocker IN (SELECT entry_id FROM contested))
    )
), settled AS (SELECT entry_id, max(pass) AS pass FROM waiting GROUP BY entry_id),
granted AS (
    SELECT entry_id,
           (SELECT coalesce(max(reservation_id), 0) FROM reservation)
           + row_number() OVER (ORDER BY entry_id) AS reservation_id
    FROM settled s
    WHERE NOT EXISTS (SELECT 1 FROM blocks b JOIN settled rival ON rival.entry_id = blocker
                      WHERE b.entry_id = s.entry_id AND rival.pass >= s.pass)
), beaten AS (
    SELECT entry_id, bool_or(by_room) AS by_room FROM blocks
    WHERE blocker IN (SELECT entry_id FROM granted) GROUP BY entry_id
)
SELECT entry_id,
       coalesce(room_fault, if(by_room, 'conflict', own_fault),
                if(reservation_id IS NULL, 'duplicate_stay', 'accepted')) AS outcome,
       reservation_id, if(reservation_id IS NULL, NULL, price) AS total
FROM screened LEFT JOIN granted USING (entry_id) LEFT JOIN beaten USING (entry_id)

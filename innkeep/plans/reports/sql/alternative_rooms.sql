-- uses: requests, stays
WITH periods AS (SELECT DISTINCT arrival, departure FROM requests WHERE arrival <= departure),
taken AS MATERIALIZED (
    SELECT DISTINCT p.arrival, p.departure, room_id AS room_number
    FROM periods p JOIN stays s ON s.arrival <= p.departure AND s.departure >= p.arrival
    WHERE s.arrival <= s.departure
), turned_away AS (
    SELECT * FROM requests
    JOIN taken USING (arrival, departure, room_number) JOIN room USING (room_number)
), offers AS (
    SELECT entry_id, room_number AS offered_room, cost AS offered_cost
    FROM (SELECT entry_id, arrival, departure, room_type_id FROM turned_away)
    JOIN room USING (room_type_id)
    ANTI JOIN taken USING (arrival, departure, room_number)
    WHERE cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY cost, room_number) = 1
)
SELECT entry_id, room_number, offered_room, offered_cost
FROM turned_away LEFT JOIN offers USING (entry_id)

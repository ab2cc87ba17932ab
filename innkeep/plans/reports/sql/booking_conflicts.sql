-- uses: requests, stays
SELECT entry_id, reservation_id, room_number,
       coalesce(r.arrival BETWEEN s.arrival AND s.departure, false) AS arrival_inside,
       coalesce(r.departure BETWEEN s.arrival AND s.departure, false) AS departure_inside
FROM requests r JOIN stays s ON room_id = room_number
WHERE arrival_inside OR departure_inside

-- uses: stays
WITH typed AS (SELECT room_number, type_id FROM room JOIN room_type ON type_id = room_type_id),
occupied AS (
    SELECT DISTINCT type_id, room_number,
           unnest(range(arrival, departure, INTERVAL 1 DAY))::DATE AS night
    FROM stays JOIN typed ON room_number = room_id
), calendar AS (
    SELECT unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS night
    FROM occupied
)
SELECT night, type_id, rooms, count(room_number) AS occupied_rooms,
       occupied_rooms / rooms AS occupancy
FROM (SELECT type_id, count(*) AS rooms FROM typed GROUP BY type_id)
JOIN calendar ON true
LEFT JOIN occupied USING (type_id, night)
GROUP BY night, type_id, rooms

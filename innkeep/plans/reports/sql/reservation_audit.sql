WITH booked AS (
    SELECT reservation_id, count(*) AS room_count,
           if(bool_and(capacity IS NOT NULL), sum(capacity), NULL)::BIGINT AS beds,
           if(bool_and(cost IS NOT NULL), sum(cost), NULL) AS nightly
    FROM (SELECT DISTINCT * FROM reservation_room)
    JOIN room ON room_number = room_id LEFT JOIN room_type ON type_id = room_type_id
    GROUP BY reservation_id
)
SELECT reservation_id, coalesce(room_count, 0) AS rooms, people_amount, beds, total,
       if(arrival <= departure, (departure - arrival) * nightly, NULL) AS list_total,
       coalesce(people_amount > beds, false) AS over_capacity,
       coalesce(total <> list_total, false) AS off_price
FROM reservation LEFT JOIN booked USING (reservation_id)
WHERE rooms = 0 OR over_capacity OR off_price

-- uses: stays
SELECT room_number, is_reserved, if(max(departure) >= '2024-01-01', 1, 0) AS expected_flag,
       max(departure) AS last_departure
FROM room LEFT JOIN stays ON room_id = room_number AND arrival <= departure
GROUP BY room_number, is_reserved
HAVING is_reserved IS DISTINCT FROM expected_flag

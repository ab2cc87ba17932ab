-- uses: stays
SELECT room_number, name AS type_name, capacity, floor, cost, 3 * cost::DECIMAL(38, 0) AS total
FROM room JOIN room_type ON type_id = room_type_id
WHERE capacity >= 2 AND room_number NOT IN (
    SELECT room_id FROM stays
    WHERE arrival <= departure AND arrival <= '2024-02-12' AND departure >= '2024-02-09'
)

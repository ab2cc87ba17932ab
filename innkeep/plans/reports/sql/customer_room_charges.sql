-- uses: stays
SELECT customer_id, reservation_id, room_id, total FROM stays WHERE customer_id IS NOT NULL

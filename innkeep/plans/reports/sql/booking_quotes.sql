-- uses: requests
SELECT entry_id, capacity, people_amount <= capacity AS fits,
       if(arrival <= departure, departure - arrival, NULL)::INTEGER AS nights,
       nights * cost::DECIMAL(38, 0) AS total
FROM requests LEFT JOIN room USING (room_number) LEFT JOIN room_type ON type_id = room_type_id

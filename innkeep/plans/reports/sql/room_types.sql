SELECT room_number, name FROM room JOIN room_type ON type_id = room_type_id

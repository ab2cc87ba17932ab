SELECT room_number, is_reserved FROM room

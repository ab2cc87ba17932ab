-- The booking requests, each once.
SELECT DISTINCT entry_id, person_id, room_number, arrival, departure, people_amount
FROM desk_log WHERE verb = 'book'

-- The distinct room links with their reservation.
SELECT DISTINCT * FROM reservation_room JOIN reservation USING (reservation_id)

-- uses: create_reservations
SELECT entry_id, outcome, total FROM create_reservations

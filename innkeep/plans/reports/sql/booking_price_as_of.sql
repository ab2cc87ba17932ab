-- uses: requests, typed_entries
WITH changes AS (
    SELECT entry_id AS price_entry_id, room_number AS changed_room, numbers['cost'] AS new_cost
    FROM typed_entries WHERE verb = 'update' AND entity = 'room' AND new_cost IS NOT NULL
), priced AS (
    SELECT requests.*, price_entry_id, coalesce(new_cost, cost)::DECIMAL(18, 0) AS cost
    FROM requests JOIN room USING (room_number)
    LEFT JOIN changes ON changed_room = room_number AND price_entry_id < entry_id
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY price_entry_id DESC) = 1
)
SELECT entry_id, room_number, price_entry_id, cost,
       if(arrival <= departure, (departure - arrival) * cost::DECIMAL(38, 0), NULL) AS total
FROM priced

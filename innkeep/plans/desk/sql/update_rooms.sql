-- uses: typed_entries
WITH accepted AS (
    SELECT * FROM typed_entries
    WHERE verb = 'update' AND entity = 'room' AND NOT unreadable
      AND ('floor' NOT IN named OR numbers['floor'] BETWEEN 0 AND 9)
      AND ('cost' NOT IN named OR numbers['cost'] IS NOT NULL)
      AND ('is_reserved' NOT IN named OR numbers['is_reserved'] IN (0, 1))
      AND length(coalesce(texts['description'], '')) <= 100
)
SELECT room_number,
       coalesce(arg_max(numbers['floor'], entry_id), floor)::INTEGER AS floor,
       coalesce(arg_max(numbers['cost'], entry_id), cost)::DECIMAL(18, 0) AS cost,
       coalesce(arg_max(numbers['is_reserved'], entry_id), is_reserved)::INTEGER AS is_reserved,
       if(bool_or('description' IN named),
          arg_max_null(texts['description'], entry_id) FILTER ('description' IN named),
          description) AS description,
       room_type_id, count(entry_id) AS updates
FROM room LEFT JOIN accepted USING (room_number)
GROUP BY room_number, floor, cost, is_reserved, description, room_type_id

WITH requests AS (
    SELECT DISTINCT entry_id, type_id,
           (SELECT count(*) FROM room WHERE room_type_id = type_id) AS rooms_using
    FROM desk_log WHERE verb = 'delete' AND entity = 'room_type'
)
SELECT *,
       CASE WHEN (type_id IN (SELECT type_id FROM room_type)) IS NOT TRUE THEN 'not_found'
            WHEN rooms_using > 0 THEN 'blocked'
            WHEN entry_id = min(entry_id) OVER (PARTITION BY type_id) THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM requests

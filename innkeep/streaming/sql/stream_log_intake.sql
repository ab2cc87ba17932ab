-- uses: log_entries
SELECT entered_at::DATE AS entry_day, verb, entity, count(*) AS entries,
       sum(copies - 1)::BIGINT AS resent,
       count(*) FILTER (
           NOT readable AND verb IN ('insert', 'update')
           AND entity IN ('person', 'hotel_customer', 'personnel', 'room_type', 'room',
                          'hotel_service', 'reservation', 'payment')) AS quarantined
FROM log_entries
JOIN (SELECT entry_id, count(*) AS copies FROM desk_log GROUP BY entry_id) USING (entry_id)
GROUP BY ALL

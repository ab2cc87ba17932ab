-- uses: requests
SELECT entry_id, count(s.reservation_id) AS match_count,
       CASE match_count WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS outcome,
       if(match_count = 1, min(s.reservation_id), NULL) AS reservation_id
FROM requests r
LEFT JOIN reservation s
       ON customer_id = person_id AND s.arrival = r.arrival AND s.departure = r.departure
GROUP BY entry_id

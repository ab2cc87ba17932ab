WITH deletes AS (SELECT * FROM desk_log WHERE verb = 'delete')
SELECT name AS customer_name, status AS customer_status, count(*) AS stored_count,
       count(*) FILTER (gone_customer IS NULL AND gone_stay IS NULL) AS refreshed_count
FROM reservation
JOIN (SELECT DISTINCT * FROM service_customer) USING (customer_id)
JOIN hotel_customer USING (customer_id)
JOIN person ON person_id = customer_id
LEFT JOIN (SELECT DISTINCT person_id AS gone_customer FROM deletes WHERE entity = 'hotel_customer')
       ON gone_customer = customer_id
LEFT JOIN (SELECT DISTINCT reservation_id AS gone_stay FROM deletes WHERE entity = 'reservation')
       ON gone_stay = reservation_id
GROUP BY ALL

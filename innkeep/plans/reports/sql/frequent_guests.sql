SELECT customer_id, status, count(*) AS reservations, min(arrival) AS first_arrival,
       max(arrival) AS last_arrival, coalesce(sum(total), 0) AS booked_total
FROM hotel_customer JOIN reservation USING (customer_id)
WHERE arrival IS NOT NULL
GROUP BY ALL HAVING count(*) > 5

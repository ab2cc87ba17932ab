SELECT upper(citizenship) AS country,
       (row_number() OVER (PARTITION BY country ORDER BY sum(total) DESC, customer_id))::INTEGER
           AS place,
       customer_id, sum(total) AS booked_total
FROM hotel_customer JOIN reservation USING (customer_id)
WHERE regexp_full_match(citizenship, '[A-Za-z]{2}') AND total IS NOT NULL
GROUP BY country, customer_id
QUALIFY place <= 10

-- uses: guests
SELECT guests.name, surname, price
FROM (SELECT DISTINCT * FROM service_customer)
JOIN hotel_service USING (service_id)
JOIN guests USING (customer_id)

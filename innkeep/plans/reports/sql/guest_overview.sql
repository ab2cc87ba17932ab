SELECT customer_id, name, surname, contact_number, status, citizenship,
       (SELECT count(*) FROM reservation WHERE customer_id = c.customer_id) AS reservations,
       (SELECT coalesce(sum(departure - arrival), 0)::BIGINT FROM reservation
        WHERE customer_id = c.customer_id AND departure > arrival) AS nights,
       (SELECT max(arrival) FROM reservation WHERE customer_id = c.customer_id) AS last_arrival,
       (SELECT coalesce(list_sort(list_distinct(list(s.name))), [])
        FROM service_customer JOIN hotel_service s USING (service_id)
        WHERE customer_id = c.customer_id) AS services,
       (SELECT count(*) FROM payment WHERE customer_id = c.customer_id) AS payments,
       (SELECT max(pay_time) FROM payment WHERE customer_id = c.customer_id) AS last_pay_time
FROM hotel_customer c LEFT JOIN person ON person_id = customer_id

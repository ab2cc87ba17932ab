WITH ordered AS (SELECT DISTINCT * FROM service_customer LEFT JOIN hotel_service USING (service_id))
SELECT (SELECT count(*) FROM reservation) AS reservations,
       (SELECT coalesce(sum(total), 0) FROM reservation) AS reservation_total,
       (SELECT count(*) FROM ordered) AS service_orders,
       (SELECT coalesce(sum(price), 0) FROM ordered) AS service_total,
       (SELECT count(*) FROM payment) AS payments,
       (SELECT coalesce(sum(amount), 0) FROM payment) AS payment_total

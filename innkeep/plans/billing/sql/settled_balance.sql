-- uses: dollar_payments
WITH ordered AS (
    SELECT DISTINCT * FROM service_customer JOIN hotel_service USING (service_id)
), sums AS (
    SELECT customer_id,
           (SELECT coalesce(sum(total), 0) FROM reservation WHERE customer_id = c.customer_id)
               AS stay_charges,
           (SELECT coalesce(sum(price), 0) FROM ordered WHERE customer_id = c.customer_id)
               AS service_charges,
           (SELECT coalesce(sum(dollars), 0) FROM dollar_payments
            WHERE customer_id = c.customer_id AND status = 'Completed') AS paid_usd,
           (SELECT coalesce(sum(dollars), 0) FROM dollar_payments
            WHERE customer_id = c.customer_id AND status = 'Pending') AS pending_usd
    FROM hotel_customer c
)
SELECT *, (stay_charges + service_charges)::DECIMAL(38, 1) - paid_usd AS owed_usd FROM sums

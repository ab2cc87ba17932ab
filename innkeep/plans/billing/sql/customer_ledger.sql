-- uses: dollar_payments
WITH postings AS (
    SELECT customer_id, arrival AS posted_on, 'charge' AS kind, reservation_id AS source_id,
           total::DECIMAL(38, 1) AS change_usd
    FROM reservation
    UNION ALL
    SELECT customer_id, pay_time::DATE, 'payment', payment_id, -dollars
    FROM dollar_payments WHERE status = 'Completed'
)
SELECT customer_id, row_number() OVER w AS line_no, posted_on, kind, source_id, change_usd,
       sum(change_usd) OVER w AS balance_usd
FROM postings SEMI JOIN hotel_customer USING (customer_id)
WHERE posted_on IS NOT NULL AND change_usd IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY posted_on, kind, source_id)

-- uses: dollar_payments
WITH bills AS (
    SELECT *, (DATE '2024-01-01' - departure)::INTEGER AS days_open,
           (sum(total) OVER (PARTITION BY customer_id ORDER BY departure, reservation_id))
               ::DECIMAL(38, 1)
           - (SELECT greatest(sum(dollars), 0) FROM dollar_payments
              WHERE customer_id = r.customer_id AND status = 'Completed'
                AND coalesce(pay_time < TIMESTAMP '2024-01-01', true)) AS uncovered
    FROM reservation r SEMI JOIN hotel_customer USING (customer_id)
    WHERE total > 0 AND departure < DATE '2024-01-01'
)
SELECT reservation_id, customer_id, least(uncovered, total) AS open_usd, days_open,
       CASE WHEN days_open <= 30 THEN '1-30' WHEN days_open <= 60 THEN '31-60'
            WHEN days_open <= 90 THEN '61-90' ELSE '91+' END AS age_band
FROM bills WHERE uncovered > 0

SELECT payment_id, lag(payment_id) OVER w AS previous_payment_id, customer_id, amount, pay_time
FROM payment
WHERE method = 'card' AND status = 'Completed' AND amount > 0
  AND customer_id IS NOT NULL AND currency IS NOT NULL AND pay_time IS NOT NULL
WINDOW w AS (
    PARTITION BY customer_id, amount,
                 translate(currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY pay_time, payment_id
)
QUALIFY pay_time <= lag(pay_time) OVER w + INTERVAL 120 SECOND

SELECT pay_time::DATE AS pay_day, method,
       translate(currency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS currency,
       count(*) AS payments, coalesce(sum(amount), 0) AS amount_total
FROM payment WHERE status = 'Completed'
GROUP BY ALL

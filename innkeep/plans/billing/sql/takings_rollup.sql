-- uses: dollar_payments
SELECT ['method', 'month', NULL, 'all'][grouping(month_start, method) + 1] AS grain,
       month_start, method, count(*) AS payments,
       coalesce(sum(dollars) FILTER (status = 'Completed'), 0) AS completed_usd,
       coalesce(sum(dollars) FILTER (status = 'Pending'), 0) AS pending_usd,
       coalesce(sum(dollars) FILTER (status = 'Failed'), 0) AS failed_usd
FROM (SELECT *, date_trunc('month', pay_time)::DATE AS month_start FROM dollar_payments)
GROUP BY ROLLUP (month_start, method)

WITH visits AS (
    SELECT customer_id, arrival,
           date_trunc('month', min(arrival) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM reservation SEMI JOIN hotel_customer USING (customer_id)
    WHERE arrival IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, arrival)::INTEGER AS months_later,
       count(DISTINCT customer_id) AS customers, cohort_size, customers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size

-- uses: load_outcomes, guests, dollar_payments
WITH accepted AS MATERIALIZED (SELECT * FROM load_outcomes WHERE outcome = 'accepted'),
booked AS (
    SELECT * FROM reservation JOIN guests USING (customer_id)
    WHERE reservation_id IN (SELECT key1 FROM accepted WHERE table_name = 'reservation')
), paid AS (
    SELECT p.*, name, surname FROM dollar_payments p JOIN guests USING (customer_id)
    WHERE payment_id IN (SELECT key1 FROM accepted WHERE table_name = 'payment')
), whole_totals(report_name, row_count, control_total) AS (
    SELECT 'room_types', count(*), NULL FROM accepted WHERE table_name = 'room'
    UNION ALL SELECT 'staff_jobs', count(*), NULL FROM accepted WHERE table_name = 'personnel'
    UNION ALL SELECT 'customer_reservations', count(*), sum(total) FROM booked
    UNION ALL SELECT 'reservation_stats', count(DISTINCT (name, surname)), count(*) FROM booked
    UNION ALL SELECT 'payments_by_name', count(DISTINCT (name, surname)), sum(amount) FROM paid
    UNION ALL SELECT 'completed_card_payments', count(*), sum(amount) FROM paid
              WHERE method = 'card' AND status = 'Completed'
    UNION ALL SELECT 'payments_of_usd_payers', count(*), sum(amount) FROM paid
              WHERE customer_id IN (SELECT customer_id FROM paid WHERE currency = 'usd')
    UNION ALL SELECT 'materialized_summary', count(DISTINCT (name, status)), count(*)
              FROM booked JOIN accepted ON table_name = 'service_customer' AND key2 = customer_id
)
SELECT report_name, row_count,
       if(report_name IN ('room_types', 'staff_jobs'), NULL, coalesce(control_total, 0))
           ::DECIMAL(38, 1) AS control_total
FROM whole_totals
UNION ALL
SELECT 'payments_in_usd', count(DISTINCT customer_id), coalesce(sum(dollars), 0) FROM paid

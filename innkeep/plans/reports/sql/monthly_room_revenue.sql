-- uses: stays
WITH slept AS (
    SELECT reservation_id, total, room_type_id,
           unnest(range(arrival, departure, INTERVAL 1 DAY)) AS night
    FROM stays JOIN room ON room_number = room_id
    WHERE total IS NOT NULL
), shares AS (
    SELECT *, total::DOUBLE / count(*) OVER (PARTITION BY reservation_id) AS share FROM slept
)
SELECT date_trunc('month', night)::DATE AS month_start, room_type_id, count(*) AS room_nights,
       fsum(share) AS revenue, revenue / room_nights AS average_rate
FROM shares GROUP BY month_start, room_type_id

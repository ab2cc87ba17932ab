-- uses: stays
WITH taken AS (
    SELECT room_number, unnest(generate_series(arrival, departure, INTERVAL 1 DAY))::DATE AS day
    FROM stays JOIN room ON room_number = room_id
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM taken
), free AS (
    SELECT room_number, day,
           day - (row_number() OVER (PARTITION BY room_number ORDER BY day))::INTEGER AS run
    FROM room JOIN calendar ON true ANTI JOIN taken USING (room_number, day)
)
SELECT room_number, min(day) AS free_from, max(day) AS free_to, count(*)::INTEGER AS free_days
FROM free GROUP BY room_number, run

-- uses: stays
SELECT room_id, a.reservation_id AS first_id, b.reservation_id AS second_id,
       greatest(a.arrival, b.arrival) AS overlap_start,
       least(a.departure, b.departure) AS overlap_end,
       (overlap_end - overlap_start)::INTEGER AS shared_nights
FROM stays a JOIN stays b USING (room_id)
WHERE first_id < second_id AND a.arrival <= a.departure AND b.arrival <= b.departure
  AND overlap_start <= overlap_end

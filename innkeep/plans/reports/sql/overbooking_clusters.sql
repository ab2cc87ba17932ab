-- uses: stays
WITH RECURSIVE clashes AS MATERIALIZED (
    SELECT DISTINCT a.reservation_id AS a, b.reservation_id AS b
    FROM stays a JOIN stays b USING (room_id)
    WHERE a.reservation_id <> b.reservation_id
      AND a.arrival < a.departure AND b.arrival < b.departure
      AND a.arrival < b.departure AND b.arrival < a.departure
), reached(member, other) AS (
    SELECT DISTINCT a, a FROM clashes
    UNION
    SELECT member, b FROM reached JOIN clashes ON a = other
)
SELECT member AS reservation_id, min(other) AS cluster_id, count(*) AS cluster_size,
       min(arrival) AS first_arrival, max(departure) AS last_departure
FROM reached JOIN reservation ON reservation.reservation_id = other
GROUP BY member

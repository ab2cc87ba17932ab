WITH ordered AS (
    SELECT DISTINCT customer_id, service_id, status FROM service_customer
    JOIN hotel_customer USING (customer_id) JOIN hotel_service USING (service_id)
), affinities AS (
    SELECT a.service_id AS owned, b.service_id, count(*) AS affinity
    FROM ordered a JOIN ordered b USING (customer_id) GROUP BY ALL
), scores AS (
    SELECT customer_id, a.service_id, sum(affinity)::BIGINT AS score
    FROM ordered o
    JOIN affinities a ON a.owned = o.service_id
    JOIN hotel_service s ON s.service_id = a.service_id
    WHERE coalesce(nullif(status, '') = nullif(required_status, ''), true)
    GROUP BY ALL
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, service_id))::INTEGER
           AS place,
       service_id, score
FROM scores ANTI JOIN ordered USING (customer_id, service_id)
QUALIFY place <= 3

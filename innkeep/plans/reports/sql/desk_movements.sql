WITH present AS (
    SELECT *, unnest(generate_series(arrival, departure, INTERVAL 1 DAY))::DATE AS day
    FROM reservation
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM present
)
SELECT day AS calendar_day, count(*) FILTER (arrival = day) AS arrivals,
       count(*) FILTER (departure = day) AS departures,
       count(*) FILTER (departure > day) AS staying,
       coalesce(sum(people_amount) FILTER (departure > day), 0)::BIGINT AS guests_staying
FROM calendar LEFT JOIN present USING (day)
GROUP BY day

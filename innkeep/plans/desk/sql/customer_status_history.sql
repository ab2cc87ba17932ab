-- uses: typed_entries
WITH events AS (
    SELECT customer_id, status, NULL AS entry_id, NULL AS entered_at FROM hotel_customer
    UNION ALL
    SELECT person_id, texts['status'], entry_id, entered_at FROM typed_entries
    WHERE verb = 'update' AND entity = 'hotel_customer' AND 'status' IN named
      AND coalesce(texts['status'], 'VIP') IN ('VIP', 'Basic', 'Regular')
      AND person_id IN (SELECT customer_id FROM hotel_customer)
), openings AS (
    SELECT * FROM events
    QUALIFY entry_id IS NULL OR status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY customer_id ORDER BY entry_id NULLS FIRST)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, status, entry_id AS from_entry_id,
       lead(entry_id) OVER w AS to_entry_id, entered_at AS changed_at
FROM openings
WINDOW w AS (PARTITION BY customer_id ORDER BY entry_id NULLS FIRST)

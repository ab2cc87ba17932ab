-- uses: stream_service_eligibility
SELECT entry_id, service_id, customer_id,
       CASE WHEN outcome <> 'eligible' THEN outcome
            WHEN is_stored OR entry_id > min(entry_id) OVER (PARTITION BY service_id, customer_id)
                 THEN 'duplicate'
            ELSE 'accepted' END AS outcome
FROM stream_service_eligibility
LEFT JOIN (SELECT DISTINCT *, true AS is_stored FROM service_customer)
     USING (service_id, customer_id)

SELECT DISTINCT service_id, customer_id, status AS customer_status, required_status, price
FROM service_customer JOIN hotel_customer USING (customer_id) JOIN hotel_service USING (service_id)
WHERE status <> required_status AND status <> '' AND required_status <> ''

-- uses: service_orders_summary
SELECT * FROM service_orders_summary

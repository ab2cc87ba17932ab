-- uses: stored_values
SELECT table_name, row_id, column_name
FROM stored_values
WHERE coalesce(value, '') = ''
  AND table_name || '.' || column_name NOT IN (
      'hotel_customer.status', 'personnel.access_level', 'room_type.description',
      'room.description', 'hotel_service.required_status', 'payment.pay_time')

"""Expected output schema of each job. Downstream consumers rely on these column names and types."""

RESULT_TYPES = {
    "add_rooms": (
        "entry_id bigint, room_number bigint, outcome string, floor int, cost decimal(18,0), "
        "is_reserved int, description string, room_type_id bigint"
    ),
    "alternative_rooms": (
        "entry_id bigint, room_number bigint, offered_room bigint, offered_cost decimal(18,0)"
    ),
    "apply_corrections": "entry_id bigint, outcome string, row_after array<string>",
    "approx_distinct_guests": "grain string, period_start date, reservations bigint, guests bigint",
    "approx_heavy_payers": "customer_id bigint, payments bigint, all_payments bigint",
    "approx_payment_quantiles": (
        "currency string, method string, payments bigint, p50 decimal(18,0), p90 decimal(18,0), "
        "p99 decimal(18,0)"
    ),
    "assign_staff_services": (
        "entry_id bigint, service_id bigint, personnel_id bigint, outcome string"
    ),
    "available_rooms": (
        "room_number bigint, type_name string, capacity int, floor int, cost decimal(18,0), "
        "total decimal(38,0)"
    ),
    "balance_statement": "customer_id bigint, line_no int, text string",
    "book_order_pay_bill": (
        "customer_id bigint, new_reservations bigint, new_orders bigint, new_payments bigint, "
        "total_due decimal(38,2), total_paid decimal(38,2), balance decimal(38,2)"
    ),
    "booking_conflicts": (
        "entry_id bigint, reservation_id bigint, room_number bigint, arrival_inside boolean, "
        "departure_inside boolean"
    ),
    "booking_price_as_of": (
        "entry_id bigint, room_number bigint, price_entry_id bigint, cost decimal(18,0), "
        "total decimal(38,0)"
    ),
    "booking_quotes": (
        "entry_id bigint, capacity int, fits boolean, nights int, total decimal(38,0)"
    ),
    "cascade_delete": "table_name string, key1 bigint, key2 bigint, requested boolean",
    "change_service_orders": "entry_id bigint, outcome string, orders_after bigint",
    "check_domain": "table_name string, row_id bigint, column_name string, bad_value string",
    "check_foreign_key": (
        "table_name string, column_name string, missing_id bigint, row_count bigint"
    ),
    "check_format": "table_name string, row_id bigint, column_name string, bad_value string",
    "check_not_null": "table_name string, row_id bigint, column_name string",
    "check_primary_key": (
        "table_name string, key1 bigint, key2 bigint, stored_rows bigint, log_entries bigint, "
        "first_entry_id bigint"
    ),
    "check_range": "table_name string, row_id bigint, rule_name string, excess bigint",
    "check_text_length": (
        "table_name string, row_id bigint, column_name string, text_length int, max_length int"
    ),
    "clustered_layout": (
        "reservation_id bigint, customer_id bigint, arrival date, contact_number string"
    ),
    "column_defaults": (
        "entry_id bigint, entity string, column_name string, defaulted boolean, value_text string"
    ),
    "completed_card_payments": (
        "name string, surname string, amount decimal(18,0), currency string, "
        "pay_time timestamp_ntz, method string, status string"
    ),
    "create_reservations": (
        "entry_id bigint, outcome string, reservation_id bigint, total decimal(38,0)"
    ),
    "customer_balance": (
        "customer_id bigint, name string, surname string, total_due decimal(38,2), "
        "total_paid decimal(38,2), balance decimal(38,2)"
    ),
    "customer_ledger": (
        "customer_id bigint, line_no bigint, posted_on date, kind string, source_id bigint, "
        "change_usd decimal(38,1), balance_usd decimal(38,1)"
    ),
    "customer_reservations": (
        "name string, surname string, status string, citizenship string, arrival date, "
        "departure date, total decimal(18,0), people_amount int"
    ),
    "customer_room_charges": (
        "customer_id bigint, reservation_id bigint, room_id bigint, total decimal(18,0)"
    ),
    "customer_status_history": (
        "customer_id bigint, version int, status string, from_entry_id bigint, "
        "to_entry_id bigint, changed_at timestamp_ntz"
    ),
    "delete_persons": "entry_id bigint, person_id bigint, outcome string",
    "delete_room_types": "entry_id bigint, type_id bigint, rooms_using bigint, outcome string",
    "desk_movements": (
        "calendar_day date, arrivals bigint, departures bigint, staying bigint, "
        "guests_staying bigint"
    ),
    "double_bookings": (
        "room_id bigint, first_id bigint, second_id bigint, overlap_start date, overlap_end date, "
        "shared_nights int"
    ),
    "double_charges": (
        "payment_id bigint, previous_payment_id bigint, customer_id bigint, amount decimal(18,0), "
        "pay_time timestamp_ntz"
    ),
    "duplicate_person_groups": "person_id bigint, group_id bigint, group_size bigint",
    "exact_one_lookup": (
        "entry_id bigint, match_count bigint, outcome string, reservation_id bigint"
    ),
    "frequent_guests": (
        "customer_id bigint, status string, reservations bigint, first_arrival date, "
        "last_arrival date, booked_total decimal(38,0)"
    ),
    "guest_overview": (
        "customer_id bigint, name string, surname string, contact_number string, status string, "
        "citizenship string, reservations bigint, nights bigint, last_arrival date, "
        "services array<string>, payments bigint, last_pay_time timestamp_ntz"
    ),
    "guest_retention": (
        "cohort_month date, months_later int, customers bigint, cohort_size bigint, "
        "retention double"
    ),
    "guest_segments": (
        "customer_id bigint, stays bigint, mean_nights double, nightly_spend double, segment int"
    ),
    "house_totals": (
        "reservations bigint, reservation_total decimal(38,0), service_orders bigint, "
        "service_total decimal(38,0), payments bigint, payment_total decimal(38,0)"
    ),
    "insert_reservations": (
        "entry_id bigint, customer_id bigint, outcome string, reservation_id bigint, "
        "arrival date, departure date, total decimal(18,0), people_amount int"
    ),
    "keyed_update": (
        "payment_id bigint, amount decimal(18,0), pay_time timestamp_ntz, method string, "
        "status string, currency string, customer_id bigint, updates bigint"
    ),
    "link_rooms": (
        "entry_id bigint, reservation_id bigint, room_number bigint, outcome string, "
        "newly_flagged boolean"
    ),
    "load_and_report": "report_name string, row_count bigint, control_total decimal(38,1)",
    "mark_rooms_reserved": "room_number bigint, was_reserved int, is_reserved int",
    "materialized_summary": (
        "customer_name string, customer_status string, service_orders_count bigint"
    ),
    "merge_customers": (
        "customer_id bigint, pas_number bigint, status string, citizenship string, "
        "last_entry_id bigint"
    ),
    "monthly_room_revenue": (
        "month_start date, room_type_id bigint, room_nights bigint, revenue double, "
        "average_rate double"
    ),
    "move_reservation_rooms": (
        "reservation_id bigint, room_id bigint, original_room_id bigint, moves bigint"
    ),
    "nightly_occupancy": (
        "night date, type_id bigint, rooms bigint, occupied_rooms bigint, occupancy double"
    ),
    "occupancy_forecast": "type_id bigint, night date, occupied_rooms bigint, forecast double",
    "overbooking_clusters": (
        "reservation_id bigint, cluster_id bigint, cluster_size bigint, first_arrival date, "
        "last_departure date"
    ),
    "payment_failure_risk": "payment_id bigint, failed boolean, risk double",
    "payments_by_name": "name string, surname string, sum_of_pays decimal(38,0)",
    "payments_in_usd": (
        "customer_name string, customer_status string, total_payment_in_usd decimal(38,1)"
    ),
    "payments_of_card_payers": (
        "payment_id bigint, customer_id bigint, amount decimal(18,0), currency string, "
        "pay_time timestamp_ntz, method string, status string"
    ),
    "payments_of_usd_payers": (
        "name string, surname string, amount decimal(18,0), pay_time timestamp_ntz"
    ),
    "person_roles": (
        "person_id bigint, name string, surname string, person_role string, "
        "customer_status string, job_title string, access_level string"
    ),
    "rebuild_database": "table_name string, outcome string, row_count bigint",
    "receivables_aging": (
        "reservation_id bigint, customer_id bigint, open_usd decimal(38,1), days_open int, "
        "age_band string"
    ),
    "record_payments": (
        "entry_id bigint, customer_id bigint, outcome string, payment_id bigint, "
        "amount decimal(18,0), pay_time timestamp_ntz, method string, status string, "
        "currency string"
    ),
    "refresh_summary": (
        "customer_name string, customer_status string, stored_count bigint, "
        "refreshed_count bigint"
    ),
    "register_customers": (
        "entry_id bigint, customer_id bigint, outcome string, pas_number bigint, status string, "
        "citizenship string"
    ),
    "register_personnel": (
        "entry_id bigint, personnel_id bigint, outcome string, job_title string, "
        "access_level string"
    ),
    "register_persons": (
        "entry_id bigint, outcome string, person_id bigint, name string, surname string, "
        "contact_number string, age int, gender string, date_of_birth date"
    ),
    "repack_rooms": (
        "reservation_id bigint, room_id bigint, room_type_id bigint, arrival date, "
        "departure date, rooms_needed bigint, slot bigint"
    ),
    "reservation_audit": (
        "reservation_id bigint, rooms bigint, people_amount int, beds bigint, "
        "total decimal(18,0), list_total decimal(38,0), over_capacity boolean, off_price boolean"
    ),
    "reservation_stats": (
        "name string, surname string, average_reservation_cost double, "
        "reservations_amount bigint, max_people int"
    ),
    "reservations_by_dates": (
        "reservation_id bigint, room_id bigint, customer_id bigint, arrival date, departure date, "
        "total decimal(18,0), people_amount int"
    ),
    "room_status": "room_number bigint, is_reserved int",
    "room_types": "room_number bigint, name string",
    "service_charges": "name string, surname string, price decimal(18,0)",
    "service_eligibility": "entry_id bigint, service_id bigint, customer_id bigint, outcome string",
    "service_orders_filtered": (
        "customer_name string, customer_status string, service_orders_count bigint"
    ),
    "service_staffing": (
        "service_id bigint, name string, customers bigint, staff bigint, "
        "order_value decimal(38,0), customers_per_staff double"
    ),
    "service_suggestions": "customer_id bigint, place int, service_id bigint, score bigint",
    "settled_balance": (
        "customer_id bigint, stay_charges decimal(38,0), service_charges decimal(38,0), "
        "paid_usd decimal(38,1), pending_usd decimal(38,1), owed_usd decimal(38,1)"
    ),
    "sql_customer_balance": (
        "entry_id bigint, person_id bigint, outcome string, total_due decimal(38,2), "
        "total_paid decimal(38,2), balance decimal(38,2)"
    ),
    "staff_jobs": "name string, surname string, job_title string",
    "stale_room_flags": (
        "room_number bigint, is_reserved int, expected_flag int, last_departure date"
    ),
    "stale_service_orders": (
        "service_id bigint, customer_id bigint, customer_status string, required_status string, "
        "price decimal(18,0)"
    ),
    "stream_create_reservations": "entry_id bigint, outcome string, total decimal(38,0)",
    "stream_customer_balance": (
        "customer_id bigint, total_due decimal(38,2), total_paid decimal(38,2), "
        "balance decimal(38,2)"
    ),
    "stream_daily_takings": (
        "pay_day date, method string, currency string, payments bigint, "
        "amount_total decimal(38,0)"
    ),
    "stream_front_desk": (
        "entry_id bigint, outcome string, new_id bigint, booked_total decimal(38,0), "
        "statement string"
    ),
    "stream_log_intake": (
        "entry_day date, verb string, entity string, entries bigint, resent bigint, "
        "quarantined bigint"
    ),
    "stream_payment_status": (
        "payment_id bigint, stored_status string, status string, last_entry_id bigint"
    ),
    "stream_room_flags": "room_number bigint, is_reserved int, first_entry_id bigint",
    "stream_service_eligibility": (
        "entry_id bigint, service_id bigint, customer_id bigint, outcome string"
    ),
    "takings_rollup": (
        "grain string, month_start date, method string, payments bigint, "
        "completed_usd decimal(38,1), pending_usd decimal(38,1), failed_usd decimal(38,1)"
    ),
    "top_guests": "country string, place int, customer_id bigint, booked_total decimal(38,0)",
    "transfer_service_orders": (
        "entry_id bigint, outcome string, original_service_id bigint, original_customer_id bigint"
    ),
    "typed_log_values": (
        "entry_id bigint, column_name string, raw_text string, state string, number_value bigint, "
        "time_value timestamp_ntz"
    ),
    "vacancy_gaps": "room_number bigint, free_from date, free_to date, free_days int",
}

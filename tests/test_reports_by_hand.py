"""Test every report and data quality check against hand-computed results on a small dataset."""

from datetime import date, datetime

import pytest

from innkeep.catalog import discover_jobs
from innkeep.plans.reports.occupancy import monthly_room_revenue
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_in_parallel,
    settings,
)
from tests.support.hotels import book, entry, log, march, write_hotel

FEB_1, FEB_29, MAR_1, MAR_2, MAR_3, MAR_5 = date(2024, 2, 1), *map(
    march, (0, 1, 2, 3, 5)
)
PAYMENT_TIMES = [
    datetime(2024, *parts)
    for parts in [(3, 1, 10), (3, 1, 10, 1), (2, 29, 9), (3, 2, 9)]
]

# All personal data is synthetic.
PHONE = "+420000000001"
ADA = ("Ada", "Quill")
BO = ("Bo", "Thorn")
HOTEL = {
    "person": [
        (1, *ADA, PHONE, 30, "female", date(1990, 1, 1)),
        (2, *BO, PHONE, 17, "male", date(1990, 1, 1)),
        (3, "Cy", "", "12345", 40, "Other", date(1980, 1, 1)),
    ],
    "hotel_customer": [
        (1, 100000001, "VIP", "CZ"),
        (2, 100000002, "Basic", "cz"),
        (9, 100000003, None, "NOR"),
    ],
    "personnel": [(2, "Cook", "LOW")],
    "room_type": [(1, "Twin", 2, 0, 0), (2, "Solo", 1, 0, 0)],
    "room": [
        (101, 1, 50, 1, None, 1),
        (102, 1, 70, 0, None, 1),
        (103, 10, 30, 1, None, 1),
    ],
    "hotel_service": [(10, "Breakfast", 10, "Basic"), (20, "Wi-Fi", 5, None)],
    "service_customer": [(10, 1), (20, 1), (20, 1), (20, 2)],
    "service_personnel": [(10, 2)],
    "reservation": [
        (1, 1, FEB_29, MAR_2, 100, 2),
        (2, 1, MAR_1, MAR_3, 200, 5),
        (3, 2, MAR_3, MAR_3, 30, 1),
    ],
    "reservation_room": [(1, 101), (2, 101), (2, 102)],
    "payment": [
        (1, 50, PAYMENT_TIMES[0], "card", "Completed", "eur", 1),
        (2, 50, PAYMENT_TIMES[1], "card", "Completed", "EUR", 1),
        (3, 20, PAYMENT_TIMES[2], "cash", "Pending", "usd", 1),
        (4, 10, PAYMENT_TIMES[3], "cash", "Failed", "gbp", 2),
    ],
    "desk_log": log(
        book(2, 102, MAR_3, MAR_5, people=3),
        entry("update", "room", {"cost": "80.5"}, room_number=102),
        book(1, 102, FEB_29, MAR_2),
        entry("insert", "personnel", {"job_title": "Cook"}, person_id=2),
        entry("balance", person_id=1),
        entry("balance", person_id=8),
    ),
}

OPTIONS = {
    "available_rooms": {"arrival": MAR_3, "departure": MAR_5},
    "frequent_guests": {"threshold": 1},
    "receivables_aging": {"day": date(2024, 4, 3)},
    "reservations_by_dates": {"arrival": MAR_1, "departure": MAR_3},
    "service_orders_filtered": {"after": FEB_29},
}

EXPECTED_STANDING_REPORTS = {
    "room_types": [(101, "Twin"), (102, "Twin"), (103, "Twin")],
    "room_status": [(101, 1), (102, 0), (103, 1)],
    "staff_jobs": [(*BO, "Cook")],
    "customer_reservations": [
        (*ADA, "VIP", "CZ", FEB_29, MAR_2, 100, 2),
        (*ADA, "VIP", "CZ", MAR_1, MAR_3, 200, 5),
        (*BO, "Basic", "cz", MAR_3, MAR_3, 30, 1),
    ],
    "payments_by_name": [(*ADA, 120), (*BO, 10)],
    "reservation_stats": [(*ADA, 150.0, 2, 5), (*BO, 30.0, 1, 1)],
    "completed_card_payments": [
        (*ADA, 50, "eur", PAYMENT_TIMES[0], "card", "Completed"),
        (*ADA, 50, "EUR", PAYMENT_TIMES[1], "card", "Completed"),
    ],
    "payments_of_usd_payers": [
        (*ADA, 50, PAYMENT_TIMES[0]),
        (*ADA, 50, PAYMENT_TIMES[1]),
        (*ADA, 20, PAYMENT_TIMES[2]),
    ],
    "payments_in_usd": [("Ada", "VIP", 60 + 50 + 20), ("Bo", "Basic", 14)],
    "reservations_by_dates": [
        (2, room, 1, MAR_1, MAR_3, 200, 5) for room in (101, 102)
    ],
    "customer_room_charges": [(1, 1, 101, 100), (1, 2, 101, 200), (1, 2, 102, 200)],
    "service_charges": [(*ADA, 10), (*ADA, 5), (*BO, 5)],
    "service_orders_filtered": [("Ada", "VIP", 2), ("Bo", "Basic", 1)],
    "service_orders_summary": [("Ada", "VIP", 4), ("Bo", "Basic", 1)],
    "materialized_summary": [("Ada", "VIP", 4), ("Bo", "Basic", 1)],
}
EXPECTED_QUALITY_CHECKS = {
    "typed_log_values": [(2, "cost", "80.5", "ok", 81, None)],
    "column_defaults": [(4, "personnel", "access_level", True, "LOW")],
    "check_not_null": [("person", 3, "surname")],
    "check_text_length": [("hotel_customer", 9, "citizenship", 3, 2)],
    "check_domain": [("person", 3, "gender", "Other")],
    "check_range": [("person", 2, "min_age", 1), ("room", 103, "floor_range", 1)],
    "check_format": [
        ("person", 3, "contact_number", "12345"),
        ("hotel_customer", 9, "citizenship", "NOR"),
    ],
    "check_primary_key": [
        ("service_customer", 20, 1, 2, 0, None),
        ("personnel", 2, None, 1, 1, 4),
    ],
    "check_foreign_key": [("hotel_customer", "customer_id", 9, 1)],
}
EXPECTED_REQUEST_REPORTS = {
    "booking_quotes": [(1, 2, False, 2, 140), (3, 2, True, 2, 140)],
    "booking_conflicts": [(1, 2, 102, True, False), (3, 2, 102, False, True)],
    "booking_price_as_of": [(1, 102, None, 70, 140), (3, 102, 2, 81, 162)],
    "available_rooms": [(103, "Twin", 2, 10, 30, 60)],
    "alternative_rooms": [(1, 102, 103, 30), (3, 102, 103, 30)],
    "exact_one_lookup": [(1, 0, "none", None), (3, 1, "one", 1)],
}
EXPECTED_CALENDAR_REPORTS = {
    "nightly_occupancy": [
        (FEB_29, 1, 3, 1, 1 / 3),
        (MAR_1, 1, 3, 2, 2 / 3),
        (MAR_2, 1, 3, 2, 2 / 3),
    ],
    "monthly_room_revenue": [(FEB_1, 1, 1, 50.0, 50.0), (MAR_1, 1, 5, 250.0, 50.0)],
    "vacancy_gaps": [(102, FEB_29, FEB_29, 1), (103, FEB_29, MAR_3, 4)],
    "desk_movements": [
        (FEB_29, 1, 0, 1, 2),
        (MAR_1, 1, 0, 2, 7),
        (MAR_2, 0, 1, 1, 5),
        (MAR_3, 1, 2, 0, 0),
    ],
    "stale_room_flags": [(102, 0, 1, MAR_3), (103, 1, 0, None)],
    "double_bookings": [(101, 1, 2, MAR_1, MAR_2, 1)],
    "overbooking_clusters": [(1, 1, 2, FEB_29, MAR_3), (2, 1, 2, FEB_29, MAR_3)],
    "reservation_audit": [
        (2, 2, 5, 4, 200, 240, True, True),
        (3, 0, 1, None, 30, None, False, False),
    ],
}
EXPECTED_PEOPLE_AND_SERVICE_REPORTS = {
    "person_roles": [
        (1, *ADA, "customer", "VIP", None, None),
        (2, *BO, "both", "Basic", "Cook", "LOW"),
        (3, "Cy", "", "neither", None, None, None),
    ],
    "guest_overview": [
        (
            1,
            *ADA,
            PHONE,
            "VIP",
            "CZ",
            2,
            4,
            MAR_1,
            ["Breakfast", "Wi-Fi"],
            3,
            PAYMENT_TIMES[1],
        ),
        (2, *BO, PHONE, "Basic", "cz", 1, 0, MAR_3, ["Wi-Fi"], 1, PAYMENT_TIMES[3]),
        (9, None, None, None, None, "NOR", 0, 0, None, [], 0, None),
    ],
    "frequent_guests": [(1, "VIP", 2, FEB_29, MAR_1, 300)],
    "top_guests": [("CZ", 1, 1, 300), ("CZ", 2, 2, 30)],
    "guest_retention": [
        (FEB_1, 0, 1, 1, 1.0),
        (FEB_1, 1, 1, 1, 1.0),
        (MAR_1, 0, 1, 1, 1.0),
    ],
    "duplicate_person_groups": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "service_staffing": [
        (10, "Breakfast", 1, 1, 10, 1.0),
        (20, "Wi-Fi", 2, 0, 10, None),
    ],
    "staff_services": [(2, *BO, "Cook", 10, "Breakfast")],
    "stale_service_orders": [(10, 1, "VIP", "Basic", 10)],
    "service_suggestions": [(2, 1, 10, 1)],
}
EXPECTED_BILLING_REPORTS = {
    "customer_balance": [(1, *ADA, 2 * 300 + 2 * 15, 120, 510), (2, *BO, 35, 10, 25)],
    "sql_customer_balance": [
        (5, 1, "answered", 630, 120, 510),
        (6, 8, "unknown_person", None, None, None),
    ],
    "balance_statement": [
        (1, 1, "Customer Ada Quill have total orders on: $630"),
        (1, 2, "Customer Ada Quill paid: $120"),
        (1, 3, "Customer Ada Quill have to pay: $510"),
        (2, 1, "Customer Bo Thorn have total orders on: $35"),
        (2, 2, "Customer Bo Thorn paid: $10"),
        (2, 3, "Customer Bo Thorn have to pay: $25"),
    ],
    "settled_balance": [
        (1, 300, 15, 110, 20, 205),
        (2, 30, 5, 0, 0, 35),
        (9, 0, 0, 0, 0, 0),
    ],
    "customer_ledger": [
        (1, 1, FEB_29, "charge", 1, 100, 100),
        (1, 2, MAR_1, "charge", 2, 200, 300),
        (1, 3, MAR_1, "payment", 1, -60, 240),
        (1, 4, MAR_1, "payment", 2, -50, 190),
        (2, 1, MAR_3, "charge", 3, 30, 30),
    ],
    "receivables_aging": [(2, 1, 190, 31, "31-60"), (3, 2, 30, 31, "31-60")],
    "house_totals": [(3, 330, 3, 20, 4, 130)],
    "takings_rollup": [
        ("method", FEB_1, "cash", 1, 0, 20, 0),
        ("method", MAR_1, "card", 2, 110, 0, 0),
        ("method", MAR_1, "cash", 1, 0, 0, 14),
        ("month", FEB_1, None, 1, 0, 20, 0),
        ("month", MAR_1, None, 3, 110, 0, 14),
        ("all", None, None, 4, 110, 20, 14),
    ],
    "double_charges": [(2, 1, 1, 50, PAYMENT_TIMES[1])],
    "payments_of_card_payers": [
        (1, 1, 50, "eur", PAYMENT_TIMES[0], "card", "Completed"),
        (2, 1, 50, "EUR", PAYMENT_TIMES[1], "card", "Completed"),
        (3, 1, 20, "usd", PAYMENT_TIMES[2], "cash", "Pending"),
    ],
}
EXPECTED = (
    EXPECTED_STANDING_REPORTS
    | EXPECTED_QUALITY_CHECKS
    | EXPECTED_REQUEST_REPORTS
    | EXPECTED_CALENDAR_REPORTS
    | EXPECTED_PEOPLE_AND_SERVICE_REPORTS
    | EXPECTED_BILLING_REPORTS
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_hotel(tmp_path_factory.mktemp("by_hand"), **HOTEL)
    jobs_by_name = discover_jobs()

    def run_job(name):
        return collect_rows(jobs_by_name[name](spark, source, **OPTIONS.get(name, {})))

    return run_in_parallel(run_job, EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion"])
def test_revenue_counts_all_nights_when_month_starts_in_dst_gap(spark, hotel, zone):
    source = hotel(
        room=[(101, 1, 50, 1, None, 1)],
        reservation=[(1, 1, date(2023, 10, 30), date(2023, 11, 2), 300)],
        reservation_room=[(1, 101)],
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        monthly_rows = sorted(collect_rows(monthly_room_revenue(spark, source)))
    assert monthly_rows == [
        (date(2023, 10, 1), 1, 2, 200, 100),
        (date(2023, 11, 1), 1, 1, 100, 100),
    ]

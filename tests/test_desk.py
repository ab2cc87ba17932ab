"""Test that desk jobs match the reference implementation, publish results and are idempotent."""

from datetime import date

import pytest

from innkeep.catalog import discover_jobs
from innkeep.plans.desk.booking import book_requests, create_reservations
from innkeep.plans.desk.cycle import book_order_pay_bill
from innkeep.plans.desk.deletes import cascade_delete, delete_persons
from innkeep.plans.desk.flags import mark_rooms_reserved
from innkeep.plans.desk.inserts import (
    record_payments,
    register_customers,
    register_persons,
)
from innkeep.plans.desk.relinking import change_service_orders, move_reservation_rooms
from innkeep.plans.quality.records import check_foreign_key
from innkeep.schema import TABLES
from innkeep.sources.files import HadoopPath
from innkeep.sources.tables import Store, open_store
from tests.support.clerk import ReferenceDesk
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_in_parallel,
    settings,
)
from tests.support.hotels import (
    book,
    entry,
    log,
    march,
    make_dirty_hotel,
    read_hotel,
    write_table,
)

CASCADING_TABLES = (
    "hotel_customer",
    "personnel",
    "hotel_service",
    "room",
    "reservation",
)
GUEST_CYCLE_KINDS = [
    ("book", None),
    ("insert", "service_customer"),
    ("insert", "payment"),
]
ENTRY_KINDS_BY_JOB = {
    "register_persons": [("insert", "person")],
    "register_customers": [("insert", "hotel_customer")],
    "register_personnel": [("insert", "personnel")],
    "add_room_types": [("insert", "room_type")],
    "add_rooms": [("insert", "room")],
    "add_services": [("insert", "hotel_service")],
    "record_payments": [("insert", "payment")],
    "insert_reservations": [("insert", "reservation")],
    "service_eligibility": [("insert", "service_customer")],
    "assign_staff_services": [("insert", "service_personnel")],
    "link_rooms": [("insert", "reservation_room")],
    "create_reservations": [("book", None)],
    "keyed_update": [("update", "payment")],
    "update_rooms": [("update", "room")],
    "merge_customers": [("insert", "hotel_customer"), ("update", "hotel_customer")],
    "change_service_orders": [("update", "service_customer")],
    "move_reservation_rooms": [("update", "reservation_room")],
    "cascade_delete": [("delete", name) for name in CASCADING_TABLES],
    "delete_room_types": [("delete", "room_type")],
}


def assert_tables_match(store, reference):
    for name in set(TABLES) & set(store.published):
        df = store[name].distinct() if TABLES[name].is_link else store[name]
        assert_same_rows(collect_rows(df), reference.rows(name))


@pytest.fixture(scope="module")
def run_twice(spark, messy, tmp_path_factory):
    """Run each job twice and return futures with its target directory and both runs' rows."""
    base_dir = tmp_path_factory.mktemp("desk")
    jobs = discover_jobs()

    def run_job_twice(name):
        target = base_dir / name
        return target, *(
            collect_rows(jobs[name](spark, messy, target)) for _ in range(2)
        )

    return run_in_parallel(run_job_twice, ENTRY_KINDS_BY_JOB)


@pytest.mark.parametrize("name", ENTRY_KINDS_BY_JOB)
def test_job_is_idempotent(spark, run_twice, name):
    target, first_rows, second_rows = run_twice[name].result()
    assert_same_rows(second_rows, first_rows)
    assert Store(spark, target).version == 1


@pytest.mark.parametrize("name", ENTRY_KINDS_BY_JOB)
def test_published_tables_match_reference(spark, messy, run_twice, name):
    target, _, _ = run_twice[name].result()
    baseline = ReferenceDesk(read_hotel(messy))
    reference = ReferenceDesk(read_hotel(messy)).work(*ENTRY_KINDS_BY_JOB[name])
    store = Store(spark, target)
    assert_tables_match(store, reference)
    assert all(
        reference.rows(t) == baseline.rows(t)
        for t in TABLES
        if t not in store.published
    )

    (quarantine_df,) = (
        store[table] for table in store.published if table.endswith("_quarantine")
    )
    assert quarantine_df.filter("reason IS NULL").isEmpty()
    if name != "cascade_delete":
        outcomes = reference.report("entry_id", "outcome")
        rejected = [row for row in outcomes if row[1] not in ("accepted", "deleted")]
        assert_same_rows(collect_rows(quarantine_df, "entry_id", "outcome"), rejected)


@pytest.fixture(
    params=[("sample", "20000"), ("messy", "-1")], ids=["some_large", "all_large"]
)
def source(request, spark):
    """Yield a source with the broadcast threshold set so that some or all tables exceed it."""
    fixture_name, threshold = request.param
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield request.getfixturevalue(fixture_name)


def test_bookings_match_reference(spark, source):
    reference = ReferenceDesk(read_hotel(source)).work(("book", None))
    expected = reference.report("entry_id", "outcome", "new_id", "booked_total")
    assert_same_rows(collect_rows(create_reservations(spark, source)), expected)


def test_order_changes_match_reference(spark, source):
    reference = ReferenceDesk(read_hotel(source)).work(("update", "service_customer"))
    expected = reference.report("entry_id", "outcome", "orders_after")
    assert_same_rows(collect_rows(change_service_orders(spark, source)), expected)


def test_room_moves_match_reference(spark, source):
    reference = ReferenceDesk(read_hotel(source)).work(("update", "reservation_room"))
    expected = [
        (*key, link.get("origin", link["room_id"]), link.get("moves", 0))
        for key, link in reference.tables["reservation_room"].items()
    ]
    assert_same_rows(collect_rows(move_reservation_rooms(spark, source)), expected)


def test_incremental_room_moves_match_single_run(spark, messy, hotel, target):
    tables = read_hotel(messy)
    full_log = sorted(tables["desk_log"], key=lambda row: row["entry_id"])
    for log_length in (300, 301, 800, None):
        source = hotel(**tables | {"desk_log": full_log[:log_length]})
        links_df = move_reservation_rooms(spark, source, target)
    assert_same_rows(
        collect_rows(links_df), collect_rows(move_reservation_rooms(spark, messy))
    )


def test_total_exceeding_18_digits_is_stored_and_billed(spark, hotel, target):
    cost = 10**18 - 1
    delete_entry = entry("delete", "reservation", reservation_id=1)
    source = hotel(
        person=[(1,)],
        hotel_customer=[(1,)],
        room_type=[(1,)],
        room=[(101, 1, cost, 1, None, 1)],
        reservation=[(1, 1, march(8), march(9), 5)],
        desk_log=log(book(1, 101, march(1), march(4)), delete_entry),
    )
    assert book_order_pay_bill(spark, source, target).first().total_due == 3 * cost + 5
    cascade_delete(spark, source, target)
    assert collect_rows(Store(spark, target)["reservation"], "total") == [(3 * cost,)]


def test_cascade_delete_does_not_rewrite_unaffected_tables(spark, hotel, target):
    ids = {"room_number": 101, "person_id": 9}
    deletes = log(entry("delete", "room", **ids), entry("delete", "personnel", **ids))
    source = hotel(
        room=[(101,)], personnel=[(1,)], reservation_room=[(1, 101)], desk_log=deletes
    )
    cascade_delete(spark, source, target)
    assert Store(spark, target).published.keys() & TABLES.keys() == {
        "room",
        "reservation_room",
    }


def test_full_cycle_bills_from_updated_tables(spark, source, target):
    before = ReferenceDesk(read_hotel(source))
    after = ReferenceDesk(read_hotel(source)).work(*GUEST_CYCLE_KINDS)
    expected = []
    for customer_id in (
        after.tables["hotel_customer"].keys() & after.tables["person"].keys()
    ):
        added_counts = [
            len(after.of_customer(name, customer_id))
            - len(before.of_customer(name, customer_id))
            for name in ("reservation", "service_customer", "payment")
        ]
        _, *amounts = after.balance({"person_id": customer_id}).values()
        expected.append((customer_id, *added_counts, *amounts))
    assert_same_rows(collect_rows(book_order_pay_bill(spark, source, target)), expected)
    assert_tables_match(Store(spark, target), after)


@pytest.mark.parametrize(
    "job", [book_order_pay_bill, change_service_orders, move_reservation_rooms]
)
def test_empty_input_returns_no_rows(spark, hotel, job):
    assert collect_rows(job(spark, hotel())) == []


def test_booking_rules_produce_expected_outcomes(spark, hotel):
    cases = [
        (book(1, 999, march(1), march(2)), "unknown_room"),
        (book(1, 103, march(1), march(2), people=3), "over_capacity"),
        (book(1, 103, march(1), march(2)), "ignored"),
        (book(2, 101, march(12), march(14)), "conflict"),
        (book(77, 101, None, march(11)), "conflict"),
        (book(1, 102, march(10), march(12)), "duplicate_stay"),
        (book(2, 101, march(9), march(13)), "accepted"),
        (book(2, 102, march(9), march(13)), "duplicate_stay"),
        (book(1, 102, march(13), march(13)), "accepted"),
        (book(1, 102, march(22), march(20)), "invalid_row"),
        (book(1, 102, march(20), march(22)), "accepted"),
        (book(2, 102, march(22), march(25)), "conflict"),
        (book(1, 102, march(24), march(26)), "accepted"),
        (book(2, 101, march(22), march(25)), "accepted"),
    ]
    source = hotel(
        hotel_customer=[(1,), (2,)],
        room_type=[(1, "Twin", 2)],
        room=[
            (101, 1, 50, 1, None, 1),
            (102, 1, 70, 1, None, 1),
            (103, 1, 70, 0, None, 1),
        ],
        reservation=[(40, 1, march(10), march(12))],
        reservation_room=[(40, 101)],
        desk_log=log(*(request for request, _ in cases)),
    )
    decisions = sorted(collect_rows(create_reservations(spark, source)))
    assert [row[1] for row in decisions] == [outcome for _, outcome in cases]
    accepted = [row[2:] for row in decisions if row[1] == "accepted"]
    assert accepted == [(41, 200), (42, 0), (43, 140), (44, 140), (45, 150)]


def test_booking_external_requests_is_idempotent(spark, hotel, target):
    source = hotel(
        hotel_customer=[(1,)], room_type=[(1,)], room=[(101, 1, 50, 1, None, 1)]
    )
    store = open_store(spark, source, target)
    columns = [
        "entry_id",
        "person_id",
        "room_number",
        "arrival",
        "departure",
        "people_amount",
    ]
    requests_df = spark.createDataFrame([(7, 1, 101, march(1), march(4), 2)], columns)
    for _ in range(2):
        decisions_df = book_requests(store, requests_df)
        assert collect_rows(decisions_df, "entry_id", "outcome", "total") == [
            (7, "accepted", 150)
        ]
        assert collect_rows(store["reservation_room"]) == [(1, 101)]


def test_failure_before_manifest_commit_publishes_nothing(
    spark, messy, target, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopPath, "create_text", raise_os_error)
        create_reservations(spark, messy, target)
    assert not Store(spark, target).published
    create_reservations(spark, messy, target)
    assert_tables_match(
        Store(spark, target), ReferenceDesk(read_hotel(messy)).work(("book", None))
    )


def test_incremental_run_appends_only_new_log_entries(spark, hotel, target):
    tables = make_dirty_hotel(seed=4)
    full_log = sorted(tables["desk_log"], key=lambda row: row["entry_id"])
    source = hotel(**tables | {"desk_log": full_log[:600]})
    record_payments(spark, source, target)
    initial_parts = Store(spark, target).published["payment"].parts
    write_table(source / "desk_log.parquet", "desk_log", full_log)

    decisions_df = record_payments(spark, source, target)
    reference = ReferenceDesk(read_hotel(source)).work(("insert", "payment"))
    expected = reference.report("entry_id", "outcome", "new_id")
    assert_same_rows(
        collect_rows(decisions_df, "entry_id", "outcome", "payment_id"), expected
    )
    assert_tables_match(Store(spark, target), reference)
    assert Store(spark, target).published["payment"].parts[:-1] == initial_parts


def test_jobs_sharing_a_target_read_earlier_writes(spark, hotel, target):
    # The personal data is synthetic.
    person = {
        "name": "Bo",
        "surname": "Thorn",
        "contact_number": "+999000000002",
        "age": 40,
        "gender": "female",
        "date_of_birth": date(1984, 2, 29),
    }
    passport = {"pas_number": 10**8, "citizenship": "no"}
    source = hotel(
        desk_log=log(
            entry("insert", "person", person),
            entry("insert", "hotel_customer", passport, person_id=1),
            entry("delete", "person", person_id=1),
        )
    )
    register_persons(spark, source, target)
    assert collect_rows(register_customers(spark, source, target)) == [
        (2, 1, "accepted", 10**8, "Basic", "no")
    ]
    assert collect_rows(delete_persons(spark, target, target)) == [
        (3, 1, "blocked_customer")
    ]


def test_mark_rooms_reserved_updates_only_flags_and_is_idempotent(spark, hotel, target):
    rooms = [(101, 1, 50, None, "linked", 1), (102, 1, 60, 0, "orphaned link", 1)]
    source = hotel(
        room=rooms, reservation=[(1,)], reservation_room=[(1, 101), (1, 101), (2, 102)]
    )
    for previous_flag in (None, 1):
        flags = sorted(collect_rows(mark_rooms_reserved(spark, source, target)))
        assert flags == [(101, previous_flag, 1), (102, 0, 0)]
    assert sorted(collect_rows(Store(spark, target)["room"])) == [
        (101, 1, 50, 1, "linked", 1),
        rooms[1],
    ]


def test_cascade_delete_creates_no_new_orphans(spark, messy, target):
    cascade_delete(spark, messy, target)
    orphans_before, orphans_after = (
        {row[:3] for row in collect_rows(check_foreign_key(spark, path))}
        for path in (messy, target)
    )
    assert orphans_after <= orphans_before


def test_deleted_persons_are_removed_from_table(spark, sample, target):
    decisions = delete_persons(spark, sample, target).collect()
    deleted_ids = {row.person_id for row in decisions if row.outcome == "deleted"}
    source_ids = {row["person_id"] for row in read_hotel(sample)["person"]}
    assert deleted_ids
    assert {
        row.person_id for row in Store(spark, target)["person"].collect()
    } == source_ids - deleted_ids

"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from innkeep.catalog import discover_jobs
from innkeep.definitions import load_sql_definitions
from innkeep.plans.desk.front_desk import FRONT_DESK_STEP
from innkeep.sources.tables import Store, open_store
from innkeep.streaming.desk import (
    stream_create_reservations,
    stream_front_desk,
    stream_log_intake,
)
from innkeep.streaming.payments import BALANCES
from tests.support.clerk import ReferenceDesk
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.support.hotels import (
    book,
    make_high_churn_hotel,
    entry,
    log,
    march,
    read_hotel,
    write_table,
)

INPUT_TABLE_BY_JOB = {
    "stream_service_eligibility": "desk_log",
    "stream_room_flags": "desk_log",
    "stream_log_intake": "desk_log",
    "stream_payment_status": "desk_log",
    "stream_customer_balance": "payment",
    "stream_daily_takings": "payment",
}


def write_stream_file(source, table, file_index, rows):
    """Add a file to a streaming source, setting its mtime so files are read in index order."""
    staging_path = source / f"{table}.parquet" / "_arriving"
    write_table(staging_path, table, rows)
    os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
    staging_path.rename(staging_path.with_name(f"part-{file_index}.parquet"))


def run_with_crash_and_resume(spark, monkeypatch, job, source, target, table, rows):
    """Start with empty input, crash just after publishing the second of three batches, and resume."""
    (source / f"{table}.parquet").mkdir()
    job(spark, source, target)
    batch_size = len(rows) // 3 + 1
    for file_index in range(2):
        write_stream_file(
            source,
            table,
            file_index,
            rows[file_index * batch_size : (file_index + 1) * batch_size],
        )
    original_publish = Store.publish

    def publish_and_crash(store, change):
        original_publish(store, change)
        if 1 in change.marks.values():
            raise OSError("stopped before Spark recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "publish", publish_and_crash)
        job(spark, source, target, files_per_batch=1)
    write_stream_file(source, table, 2, rows[2 * batch_size :])
    return job(spark, source, target, files_per_batch=1)


@pytest.mark.parametrize("name", INPUT_TABLE_BY_JOB)
def test_stream_is_idempotent_on_batch_replay(
    spark, monkeypatch, messy, hotel, target, name
):
    tables = read_hotel(messy)
    table = INPUT_TABLE_BY_JOB[name]
    job = discover_jobs()[name]
    source = hotel(**tables | {table: None})
    result_df = run_with_crash_and_resume(
        spark, monkeypatch, job, source, target, table, tables[table]
    )
    assert_same_rows(
        collect_rows(result_df), run_sql(messy, load_sql_definitions()[name])[1]
    )


def test_streamed_bookings_match_reference(spark, monkeypatch, messy, hotel, target):
    tables = read_hotel(messy)
    sorted_entries = sorted(tables["desk_log"], key=lambda row: row["entry_id"])
    entries_with_duplicates = sorted_entries + sorted_entries[:100]
    source = hotel(**tables | {"desk_log": None})
    job = stream_create_reservations
    result_df = run_with_crash_and_resume(
        spark, monkeypatch, job, source, target, "desk_log", entries_with_duplicates
    )
    reference = ReferenceDesk(tables).work(("book", None))
    assert_same_rows(
        collect_rows(result_df), reference.report("entry_id", "outcome", "booked_total")
    )
    assert_same_rows(
        collect_rows(Store(spark, target)["reservation"]), reference.rows("reservation")
    )


def assert_front_desk_matches_reference(spark, tables, target, result_df):
    reference = ReferenceDesk(tables).work(*FRONT_DESK_STEP.kinds)
    entries_by_id = dict(reference.log)
    for balance_result in (
        result for result in reference.results if result["outcome"] == "answered"
    ):
        person = reference.tables["person"][
            entries_by_id[balance_result["entry_id"]]["person_id"]
        ]
        prefix = f"Customer {person['name'] or ''} {person['surname'] or ''}"
        balance_result["statement"] = (
            f"{prefix} have total orders on: ${balance_result['total_due']}\n"
            f"{prefix} paid: ${balance_result['total_paid']}\n"
            f"{prefix} have to pay: ${balance_result['balance']}"
        )
    columns = ("entry_id", "outcome", "new_id", "booked_total", "statement")
    assert_same_rows(collect_rows(result_df), reference.report(*columns))
    store = Store(spark, target)
    for name in (
        "reservation",
        "reservation_room",
        "room",
        "service_customer",
        "payment",
    ):
        assert_same_rows(collect_rows(store[name].distinct()), reference.rows(name))


def test_front_desk_stream_matches_reference(spark, monkeypatch, messy, hotel, target):
    tables = read_hotel(messy)
    sorted_entries = sorted(tables["desk_log"], key=lambda row: row["entry_id"])
    source = hotel(**tables | {"desk_log": None})
    entries_with_duplicates = sorted_entries + sorted_entries[:100]
    job = stream_front_desk
    result_df = run_with_crash_and_resume(
        spark, monkeypatch, job, source, target, "desk_log", entries_with_duplicates
    )
    assert_front_desk_matches_reference(spark, tables, target, result_df)


@pytest.mark.usefixtures("at_scale")
def test_room_links_and_bookings_see_earlier_writes_in_same_batch(spark, hotel, target):
    def make_room_link(reservation_id, room_number):
        return entry(
            "insert",
            "reservation_room",
            reservation_id=reservation_id,
            room_number=room_number,
        )

    cases = [
        (make_room_link(1, 200), "missing_parent"),
        (book(2, 200, march(8), march(9)), "ignored"),
        (book(1, 101, march(1), march(3)), "accepted"),
        (make_room_link(1, 101), "duplicate"),
        (make_room_link(1, 200), "accepted"),
        (book(2, 200, march(3), march(4)), "conflict"),
        (book(2, 200, march(8), march(9)), "accepted"),
        (book(3, 102, march(9), march(9)), "conflict"),
        (entry("balance", person_id=2), "answered"),
    ]
    tables = make_high_churn_hotel(seed=0, entries=0) | {"reservation_room": [(2, 102)]}
    tables["room"].append((200, 1, 70, 0, None, 1))
    source = hotel(**tables | {"desk_log": log(*(request for request, _ in cases))})
    result_df = stream_front_desk(spark, source, target)
    assert [row[1] for row in sorted(collect_rows(result_df))] == [
        outcome for _, outcome in cases
    ]
    assert_front_desk_matches_reference(spark, read_hotel(source), target, result_df)


def test_streamed_booking_does_not_inherit_orphaned_room_link(spark, hotel, target):
    source = hotel(
        hotel_customer=[(1,), (2,)],
        room_type=[(1, "Twin", 2)],
        room=[(101, 1, 50, 1, None, 1), (102, 1, 70, 1, None, 1)],
        reservation_room=[(1, 102)],
        desk_log=None,
    )
    requests = log(book(1, 101, march(1), march(3)), book(2, 102, march(1), march(3)))
    for file_index, request in enumerate(requests):
        write_stream_file(source, "desk_log", file_index, [request])
    result_df = stream_create_reservations(spark, source, target, files_per_batch=1)
    assert sorted(collect_rows(result_df)) == [
        (1, "accepted", 100),
        (2, "accepted", 140),
    ]


def test_running_stream_updates_table_after_each_batch(spark, hotel, target):
    source = hotel(hotel_customer=[(1,), (2,)], payment=None)
    write_stream_file(source, "payment", 0, [])
    query = BALANCES.start(open_store(spark, source, target), every="100 milliseconds")
    try:
        for file_index in (1, 2):
            write_stream_file(
                source, "payment", file_index, [{"amount": 30, "customer_id": 1}]
            )
            query.processAllAvailable()
            balances = collect_rows(
                Store(spark, target)["current_balance"], "customer_id", "balance"
            )
            assert sorted(balances) == [(1, -30 * file_index), (2, 0)]
    finally:
        query.stop()


def test_intake_deduplicates_entries_and_partitions_by_day(spark, messy, hotel, target):
    entries = read_hotel(messy)["desk_log"]
    source = hotel(desk_log=None)
    for file_index, rows in enumerate([entries[:900], entries[700:]]):
        write_stream_file(source, "desk_log", file_index, rows)
    stream_log_intake(spark, source, target, files_per_batch=1)
    store = Store(spark, target)
    ingested_df = (
        store["landed_entries"].unionByName(store["broken_entries"]).drop("entry_day")
    )
    assert_same_rows(
        collect_rows(ingested_df), {tuple(row.values()) for row in entries}
    )
    single_day_df = store["landed_entries"].filter("entry_day = DATE '2024-01-02'")
    assert "PartitionFilters: [isnotnull(entry_day" in get_physical_plan(single_day_df)

"""Check that log replay matches a reference implementation that applies entries sequentially."""

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from innkeep.plans.replay import stays
from innkeep.plans.replay.job import replay_desk_log
from innkeep.schema import TABLES
from innkeep.sources.tables import Store
from tests.support.clerk import ReferenceDesk
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_in_parallel,
    settings,
)
from tests.support.hotels import (
    book,
    make_high_churn_hotel,
    entry,
    log,
    march,
    make_dirty_hotel,
    read_hotel,
    write_hotel,
)

RESULT_COLUMNS = (
    "entry_id",
    "outcome",
    "new_id",
    "booked_total",
    "total_due",
    "total_paid",
    "balance",
)
KIND_COLUMNS = ("entry_id", "verb", "entity")


def assert_matches_reference(spark, source, target, decisions_df):
    reference = ReferenceDesk(read_hotel(source)).work()
    assert_same_rows(
        collect_rows(decisions_df, *RESULT_COLUMNS), reference.report(*RESULT_COLUMNS)
    )
    entries = {
        tuple(row[name] for name in KIND_COLUMNS)
        for row in read_hotel(source)["desk_log"]
    }
    assert_same_rows(collect_rows(decisions_df, *KIND_COLUMNS), list(entries))
    store = Store(spark, target)
    for name in TABLES:
        assert_same_rows(collect_rows(store[name]), reference.rows(name))
    success_outcomes = ("accepted", "deleted", "answered")
    rejected = [
        row
        for row in reference.report("entry_id", "outcome")
        if row[1] not in success_outcomes
    ]
    assert_same_rows(
        collect_rows(store["replay_quarantine"], "entry_id", "outcome"), rejected
    )


LOG_SCENARIOS = {
    "sample": read_hotel,
    "empty": lambda _: make_dirty_hotel(seed=5, entries=0),
    "about_stays_just_booked": lambda _: make_high_churn_hotel(
        seed=4, entries=150, rooms=4
    ),
}


@pytest.fixture(scope="module")
def replays(spark, sample, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("replays")

    def run_scenario(name):
        source = write_hotel(base_dir / name, **LOG_SCENARIOS[name](sample))
        target = base_dir / f"{name}-out"
        return source, target, replay_desk_log(spark, source, target)

    return run_in_parallel(run_scenario, LOG_SCENARIOS)


@pytest.mark.parametrize("name", LOG_SCENARIOS)
def test_full_replay_matches_reference(spark, replays, name):
    assert_matches_reference(spark, *replays[name].result())


@pytest.mark.usefixtures("at_scale")
def test_dirty_log_matches_reference_at_scale(spark, hotel, target):
    source = hotel(**make_dirty_hotel(seed=3, entries=700))
    assert_matches_reference(
        spark, source, target, replay_desk_log(spark, source, target)
    )


def test_replay_is_resumable_and_idempotent(spark, messy, target):
    partial_df = replay_desk_log(spark, messy, target, through=2**33 + 7 * 399)
    assert partial_df.count() == 400
    assert_matches_reference(
        spark, messy, target, replay_desk_log(spark, messy, target, segments=2)
    )
    assert Store(spark, target).version == 3
    assert replay_desk_log(spark, messy, target).count() == 1200
    assert Store(spark, target).version == 3


def test_repeated_booking_and_cancellation_converges_in_two_iterations(
    spark, hotel, target, monkeypatch
):
    entries = [
        log_entry
        for cycle in range(50)
        for log_entry in (
            book(1, 101, march(1), march(3)),
            book(2, 102, march(2 * cycle), march(2 * cycle + 1)),
            entry("delete", "reservation", reservation_id=8 + 2 * cycle),
        )
    ]
    snapshot = {
        "reservation": [(7, 3, march(1), march(3))],
        "reservation_room": [(7, 103)],
    }
    source = hotel(
        **make_high_churn_hotel(seed=0, entries=0)
        | snapshot
        | {"desk_log": log(*entries)}
    )
    original_follow, ids_per_call = stays._follow, []

    def follow_spy(df, *args):
        ids_per_call.append({row.reservation_id for row in df.collect()})
        assert len(ids_per_call) <= 3
        return original_follow(df, *args)

    monkeypatch.setattr(stays, "_follow", follow_spy)
    assert_matches_reference(
        spark, source, target, replay_desk_log(spark, source, target)
    )
    assert ids_per_call == [{7}, set(), set(range(8, 108, 2))]


def test_rows_not_referenced_by_log_are_written_only_once(
    spark, hotel, target, monkeypatch
):
    ids = range(1, 10_001)
    payment = {"amount": 5, "method": "cash", "status": "Pending", "currency": "usd"}
    snapshot = {
        "reservation": [(n, 1 + n % 3, march(3 - n), march(3 - n), 80, 1) for n in ids],
        "reservation_room": [(n, 101 + n % 2) for n in (*ids, 4, 10, -2)],
        "payment": [
            {"payment_id": n, "customer_id": 1 + n % 3, **payment} for n in ids
        ],
    }
    entries = log(
        book(1, 102, march(2), march(4)),
        book(2, 101, march(1), march(4)),
        entry("delete", "reservation", reservation_id=1),
        book(1, 102, march(2), march(4)),
        entry(
            "update",
            "reservation_room",
            reservation_id=4,
            room_number=101,
            new_room_number=103,
        ),
        entry("update", "payment", {"amount": 9}, payment_id=3),
        entry("delete", "hotel_customer", person_id=3),
        book(2, 101, march(1), march(4)),
        entry("delete", "room", room_number=102),
        entry("balance", "person", person_id=1),
    )
    source = hotel(
        **make_high_churn_hotel(seed=0, entries=0) | snapshot | {"desk_log": entries}
    )
    original_parquet = DataFrameWriter.parquet
    large_writes = []

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        dataset = ds.dataset(path)
        if str(target) not in path and dataset.count_rows() > 100:
            large_writes.append((dataset.schema.names, dataset.count_rows()))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        decisions_df = replay_desk_log(spark, source, target)
    assert_matches_reference(spark, source, target, decisions_df)
    # Apart from the final tables, the only large write is the deleted customer's reservation IDs.
    assert large_writes == [(["reservation_id"], len(ids) // 3)]


def test_replay_from_empty_snapshot(spark, hotel, target):
    # The personal details are synthetic.
    person = {
        "name": "Ada",
        "surname": "Quill",
        "contact_number": "+999000000001",
        "age": 30,
        "gender": "another",
        "date_of_birth": "1994-1-5",
    }
    passport = {"pas_number": 10**8, "citizenship": "NO"}
    reserved_room = {"floor": 1, "cost": 90, "is_reserved": 1}
    room_move = {"reservation_id": 1, "room_number": 110, "new_room_number": 111}
    payment = {
        "amount": "300.00",
        "method": "card",
        "status": "Completed",
        "currency": "usd",
    }
    source = hotel(
        desk_log=log(
            entry("insert", "person", person),
            entry("insert", "hotel_customer", passport, person_id=1),
            entry("insert", "room_type", {"name": "Twin", "capacity": 2}),
            entry("insert", "room", reserved_room, room_number=110, type_id=1),
            entry(
                "insert", "room", {"floor": 1, "cost": 70}, room_number=111, type_id=1
            ),
            entry("insert", "hotel_service", {"name": "Breakfast", "price": 12}),
            book(1, 111, march(20), march(21)),
            book(1, 110, march(1), march(6)),
            book(1, 110, march(2), march(4)),
            entry("update", "reservation_room", **room_move),
            book(1, 110, march(2), march(4)),
            book(1, 111, march(20), march(21)),
            entry("insert", "service_customer", service_id=1, person_id=1),
            entry("insert", "payment", payment, person_id=1),
            entry("delete", "reservation", reservation_id=3),
            entry("delete", "person", person_id=1),
            entry("balance", person_id=1),
        )
    )
    decisions_df = replay_desk_log(spark, source, target)
    decisions_by_id = {row.entry_id: row for row in decisions_df.collect()}
    booking_outcomes = [
        decisions_by_id[entry_id].outcome for entry_id in (7, 8, 9, 11, 12)
    ]
    assert booking_outcomes == [
        "ignored",
        "accepted",
        "conflict",
        "accepted",
        "accepted",
    ]
    assert decisions_by_id[16].outcome == "blocked_customer"
    assert decisions_by_id[17].balance == (450 + 12) + (180 + 12) - 300
    assert_matches_reference(spark, source, target, decisions_df)

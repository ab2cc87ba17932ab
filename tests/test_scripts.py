"""Test desk script corrections and transfers against a sequential reference implementation."""

import pytest

from innkeep.plans.desk.corrections import (
    UPDATABLE_TABLES,
    DELETABLE_TABLES,
    apply_corrections,
)
from innkeep.plans.desk.deletes import delete_room_types
from innkeep.plans.desk.relinking import transfer_service_orders
from innkeep.sources.tables import Store
from tests.support.clerk import ReferenceScriptDesk
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.hotels import entry, log, march, read_hotel

ENTRY_KINDS_BY_JOB = {
    apply_corrections: [
        *(("update", name) for name in UPDATABLE_TABLES),
        *(("delete", name) for name in DELETABLE_TABLES),
    ],
    transfer_service_orders: [("update", "service_customer")],
}


def assert_matches_reference(spark, job, source, target):
    result_df = job(spark, source, target)
    reference = ReferenceScriptDesk(read_hotel(source)).work(*ENTRY_KINDS_BY_JOB[job])
    assert_same_rows(collect_rows(result_df), reference.report(*result_df.columns))
    store = Store(spark, target)
    for _, name in ENTRY_KINDS_BY_JOB[job]:
        assert_same_rows(collect_rows(store[name].distinct()), reference.rows(name))
    quarantine_dfs = [
        store[name] for name in store.published if name.endswith("_quarantine")
    ]
    quarantined_rows = [
        row for df in quarantine_dfs for row in collect_rows(df, "entry_id", "outcome")
    ]
    rejected_rows = [
        row for row in reference.report("entry_id", "outcome") if row[1] != "accepted"
    ]
    assert_same_rows(quarantined_rows, rejected_rows)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("job", ENTRY_KINDS_BY_JOB)
def test_sample_script_matches_reference_at_scale(spark, sample, target, job):
    assert_matches_reference(spark, job, sample, target)


@pytest.mark.parametrize("job", ENTRY_KINDS_BY_JOB)
def test_incremental_runs_of_messy_script_match_reference(
    spark, messy, hotel, target, job
):
    tables = read_hotel(messy)
    script = sorted(tables["desk_script"], key=lambda row: row["entry_id"])
    for length in (0, 500, None):
        source = hotel(**tables | {"desk_script": script[:length]})
        job(spark, source, target)
    assert_matches_reference(spark, job, source, target)
    assert Store(spark, target).version == 3


def test_corrections_match_expected_outcomes(spark, hotel, target):
    def make_reservation_update(**values):
        return entry("update", "reservation", values, reservation_id=1)

    cases = [
        (make_reservation_update(arrival="2024-3-6"), "invalid", None),
        (
            make_reservation_update(departure="2024-3-9"),
            "accepted",
            ["2024-03-01", "2024-03-09", None],
        ),
        (
            make_reservation_update(arrival="2024-3-6", total="9.5"),
            "accepted",
            ["2024-03-06", "2024-03-09", "10"],
        ),
        (make_reservation_update(departure="2024-3-5"), "invalid", None),
        (make_reservation_update(arrival="soon"), "unreadable", None),
        (
            make_reservation_update(total=None) | {"reservation_entry": 1},
            "not_found",
            None,
        ),
        (
            entry("delete", "reservation_room", reservation_id=1, room_number=101),
            "accepted",
            None,
        ),
        (
            entry("delete", "reservation_room", reservation_id=1, room_number=101),
            "not_found",
            None,
        ),
    ]
    source = hotel(
        reservation=[(1, 7, march(1), march(4), None, 2)],
        reservation_room=[(1, 101), (1, 101), (1, 102)],
        desk_script=log(*(request for request, *_ in cases)),
        desk_log=log(entry("delete", "room_type", type_id=1)),
    )
    # The first desk_log and desk_script entries share an entry_id. Processing the log entry
    # must not mark the script entry as processed.
    delete_room_types(spark, source, target)
    decisions = [
        row[1:]
        for row in sorted(collect_rows(apply_corrections(spark, source, target)))
    ]
    assert decisions == [
        (outcome, row and ["1", "7", *row, "2"]) for _, outcome, row in cases
    ]
    assert collect_rows(Store(spark, target)["reservation_room"]) == [(1, 102)]


def test_transfers_match_expected_outcomes(spark, hotel):
    def make_transfer(service_id, customer_id, new_service_id, new_customer_id):
        new_keys = {"new_service_id": new_service_id, "new_person_id": new_customer_id}
        return entry(
            "update",
            "service_customer",
            service_id=service_id,
            person_id=customer_id,
            **new_keys
        )

    cases = [
        (make_transfer(10, 1, 10, 2), "status_mismatch", None, None),
        (make_transfer(10, 1, 20, 2), "duplicate", None, None),
        (make_transfer(20, 2, 20, 3), "accepted", 20, 2),
        (make_transfer(10, 1, 20, 2), "accepted", 10, 1),
        (make_transfer(10, 1, 20, 9), "not_found", None, None),
        (make_transfer(20, 2, 20, 9), "missing_parent", None, None),
        (make_transfer(20, 3, 10, None), "accepted", 20, 2),
    ]
    source = hotel(
        hotel_customer=[(1, None, "VIP"), (2, None, "Basic"), (3, None, "")],
        hotel_service=[(10, None, None, "VIP"), (20,)],
        service_customer=[(10, 1), (20, 2)],
        desk_script=log(*(request for request, *_ in cases)),
    )
    decisions = sorted(collect_rows(transfer_service_orders(spark, source)))
    assert [row[1:] for row in decisions] == [case[1:] for case in cases]

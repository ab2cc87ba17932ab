"""Tests for the validated load, the materialized summary and the clustered layout."""

from datetime import date

import pyarrow.parquet as pq

from innkeep.definitions import load_sql_definitions
from innkeep.plans.database.layout import CLUSTER_COLUMNS, clustered_layout
from innkeep.plans.database.load import (
    MATERIALIZED_REPORTS,
    load_and_report,
    rebuild_database,
)
from innkeep.plans.database.summary import (
    SUMMARY_TABLE,
    materialized_summary,
    refresh_summary,
    service_orders_filtered,
    service_orders_summary,
)
from innkeep.plans.desk.deletes import cascade_delete
from innkeep.plans.desk.inserts import record_payments, service_eligibility
from innkeep.schema import TABLES
from innkeep.sources.tables import Store
from tests.support.compare import assert_same_rows, collect_rows, run_sql, settings
from tests.support.hotels import read_hotel, write_hotel

SQL_DEFINITIONS = load_sql_definitions()


def get_expected_tables(source_dir):
    """Return the rows a load should write to each table, according to the SQL definition."""
    _, outcomes = run_sql(source_dir, SQL_DEFINITIONS["load_outcomes"])
    accepted_keys = {row[:3] for row in outcomes if row[3] == "accepted"}
    raw, tables = read_hotel(source_dir), {}
    for name, table in TABLES.items():
        rows_by_key = {
            (name, *(row[col] for col in table.key), None)[:3]: row for row in raw[name]
        }
        tables[name] = [
            {column: None if value == "" else value for column, value in row.items()}
            for key, row in rows_by_key.items()
            if key in accepted_keys
        ]
    linked_room_ids = {link["room_id"] for link in tables["reservation_room"]}
    for room in tables["room"]:
        if room["room_number"] in linked_room_ids:
            room["is_reserved"] = 1
    return tables


def test_rebuild_overwrites_target_with_accepted_rows(spark, messy, target):
    record_payments(spark, messy, target)
    rebuild_database(spark, messy, target)
    store = Store(spark, target)
    assert set(store.published) == {*TABLES, *(f"{name}_refused" for name in TABLES)}
    for name, rows in get_expected_tables(messy).items():
        assert_same_rows(
            collect_rows(store[name]), (tuple(row.values()) for row in rows)
        )
        assert store[f"{name}_refused"].filter("reason IS NULL").isEmpty()


def test_rejection_cascades_to_all_dependent_rows(spark, hotel, target):
    # The personal data is synthetic.
    source = hotel(
        person=[(1, "Ada", "", "+999000000001", 17, "female", date(2007, 1, 1))],
        hotel_customer=[(1, 10**8, None, "NO")],
        reservation=[(5, 1, date(2024, 1, 1), date(2024, 1, 1), -10, 0)],
    )
    assert sorted(collect_rows(rebuild_database(spark, source, target))) == [
        ("hotel_customer", "missing_parent", 1),
        ("person", "invalid", 1),
        ("reservation", "missing_parent", 1),
    ]
    assert (
        Store(spark, target)["person_refused"].first().reason
        == "surname: required, age: range"
    )


def test_load_converts_empty_strings_to_null_and_preserves_whitespace(
    spark, hotel, target
):
    source = hotel(room_type=[(1, "Twin", 2, 0, 0, ""), (2, " ", 2, 0, 0, " ")])
    rebuild_database(spark, source, target)
    loaded = collect_rows(Store(spark, target)["room_type"], "name", "description")
    assert_same_rows(loaded, [("Twin", None), (" ", " ")])


def test_row_with_malformed_value_is_quarantined(spark, hotel, target):
    empty_store = Store(spark, hotel())
    rows = [
        ("1", "Breakfast", "9.5", None),
        ("2", "Wi-Fi", "ten", None),
        ("3", "Wi-Fi", "", None),
    ]
    raw_df = spark.createDataFrame(
        rows, "service_id string, name string, price string, x string"
    )
    tables = {name: empty_store[name] for name in TABLES}
    tables["hotel_service"] = raw_df.withColumnRenamed("x", "required_status")
    rebuild_database(spark, tables, target)
    store = Store(spark, target)
    assert collect_rows(store["hotel_service"]) == [(1, "Breakfast", 10, None)]
    rejected = sorted(
        collect_rows(store["hotel_service_refused"], "service_id", "outcome", "reason")
    )
    assert rejected == [
        (2, "unreadable", "price: ten"),
        (3, "invalid", "price: required"),
    ]


def test_published_reports_include_only_accepted_rows(spark, sample, target, tmp_path):
    control_columns = {
        report.__name__: column for report, column in MATERIALIZED_REPORTS.items()
    }
    control_columns[SUMMARY_TABLE] = "service_orders_count"
    totals = collect_rows(load_and_report(spark, sample, target))
    clean_dir = write_hotel(tmp_path / "clean", **get_expected_tables(sample))
    expected = []
    for name, control_column in control_columns.items():
        columns, rows = run_sql(clean_dir, SQL_DEFINITIONS[name])
        assert_same_rows(collect_rows(Store(spark, target)[name]), rows)
        total = control_column and sum(
            row[columns.index(control_column)] for row in rows
        )
        expected.append((name, len(rows), total))
    assert_same_rows(totals, expected)


def test_reports_handle_empty_input(spark, hotel):
    totals = collect_rows(load_and_report(spark, hotel()), "row_count", "control_total")
    assert_same_rows(totals, [(0, None)] * 2 + [(0, 0)] * 7)


def test_materialized_summary_is_unchanged_when_base_tables_change(
    spark, sample, target
):
    snapshot = collect_rows(materialized_summary(spark, sample, target))
    cascade_delete(spark, sample, target)
    assert_same_rows(collect_rows(Store(spark, target)[SUMMARY_TABLE]), snapshot)
    assert set(collect_rows(materialized_summary(spark, sample, target))) != set(
        snapshot
    )


def test_summary_refresh_is_idempotent(spark, sample, target):
    _, expected = run_sql(sample, SQL_DEFINITIONS["refresh_summary"])
    remaining = [(name, status, count) for name, status, _, count in expected if count]
    assert len(remaining) < len(expected)
    for _ in range(2):
        assert_same_rows(collect_rows(refresh_summary(spark, sample, target)), expected)
        assert_same_rows(collect_rows(Store(spark, target)[SUMMARY_TABLE]), remaining)


def test_refresh_counts_orders_added_since_materialization(spark, sample, target):
    stale = collect_rows(materialized_summary(spark, sample, target))
    service_eligibility(spark, sample, target)
    current = collect_rows(service_orders_summary(spark, target))
    rows = collect_rows(refresh_summary(spark, sample, target))
    assert set(current) != set(stale)
    assert_same_rows((row[:3] for row in rows), current)
    assert all(refreshed <= stored for *_, stored, refreshed in rows)


def test_filtered_summary_is_sorted_by_name(spark, sample):
    names = [
        row[0]
        for row in collect_rows(service_orders_filtered(spark, sample, prefix=""))
    ]
    assert len(names) > 50
    assert names == sorted(names, key=lambda name: (name is None, name))


def test_clustered_files_have_non_overlapping_ranges(spark, sample, target):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clustered_layout(spark, sample, target)
    store = Store(spark, target)
    for name, column in CLUSTER_COLUMNS.items():
        assert_same_rows(
            collect_rows(store[name]), collect_rows(Store(spark, sample)[name])
        )
        files = sorted((target / store.published[name].parts[0]).glob("*.parquet"))
        values = [
            v
            for file in files
            for v in pq.read_table(file)[column].drop_null().to_pylist()
        ]
        assert len(files) > 1 and values == sorted(values)

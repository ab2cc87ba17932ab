"""Check that physical plans scale to large inputs."""

import re

import pytest

from innkeep.catalog import discover_jobs
from innkeep.plans.adhoc import sql
from innkeep.plans.billing.balances import balance_statement, customer_balance
from innkeep.sources.tables import Store
from tests.support.compare import (
    get_physical_plan,
    collect_rows,
    run_in_parallel,
    settings,
)

JOBS = discover_jobs()
REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[-2] in ("reports", "billing", "quality", "models")
]
# Only repack_rooms needs a Python UDF, to build each room's sequence of stays.
JOBS_WITH_PYTHON_STEPS = {"repack_rooms"}


@pytest.fixture(scope="module")
def plans_at_scale(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return run_in_parallel(
            lambda name: get_physical_plan(JOBS[name](spark, sample)), REPORTS
        )


@pytest.mark.parametrize("name", REPORTS)
def test_large_inputs_avoid_broadcasts_cross_joins_and_python_udfs(
    plans_at_scale, name
):
    plan = plans_at_scale[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert name in JOBS_WITH_PYTHON_STEPS or not re.search("InPandas|InArrow", plan)
    # Only running aggregates may broadcast, and only one row per chunk of a hot key.
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert len(broadcast_inputs) == plan.count(") BroadcastExchange")
    assert all("_carried" in columns for columns in broadcast_inputs)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("service_orders_filtered", "GreaterThan(arrival,2023-07-01)"),
        ("service_orders_filtered", "StringStartsWith(contact_number,+420)"),
        ("completed_card_payments", "EqualTo(method,card)"),
        ("reservations_by_dates", "EqualTo(departure,2023-10-25)"),
        ("available_rooms", "GreaterThanOrEqual(departure,2024-02-09)"),
        ("booking_conflicts", "GreaterThanOrEqual(departure,2024-"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample, name, pushed):
    assert pushed in get_physical_plan(JOBS[name](spark, sample))


def test_billing_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(customer_balance(spark, sample))
    assert "ReadSchema: struct<amount:decimal(18,0),customer_id:bigint>" in plan
    assert "ReadSchema: struct<customer_id:bigint,total:decimal(18,0)>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["top_guests"](spark, sample)
    )


@pytest.mark.parametrize("name", ["takings_rollup", "approx_distinct_guests"])
def test_subtotals_use_single_scan(spark, sample, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_physical_plan(JOBS[name](spark, sample)).count("ReadSchema") == 1


def test_balance_sql_function_pushes_down_customer_filter(spark, sample):
    customer = customer_balance(spark, sample).where("total_due > 0").first()
    result_df = sql(
        spark, sample, f"SELECT * FROM customer_balance({customer.customer_id})"
    )
    assert collect_rows(result_df) == [customer[3:]]
    assert (
        get_physical_plan(result_df).count(
            f"EqualTo(customer_id,{customer.customer_id})"
        )
        == 3
    )


def test_balance_statement_pushes_down_customer_filter(spark, sample, monkeypatch):
    all_rows = collect_rows(balance_statement(spark, sample))
    customer_id = all_rows[0][0]
    original_publish = Store.publish
    plans = []

    def publish_spy(store, change):
        plans.append(get_physical_plan(change.replace["balance_statement"]))
        original_publish(store, change)

    monkeypatch.setattr(Store, "publish", publish_spy)
    assert (
        sorted(collect_rows(balance_statement(spark, sample, customer_id=customer_id)))
        == all_rows[:3]
    )
    assert (
        len(re.findall(rf"EqualTo\((customer|person)_id,{customer_id}\)", plans[0]))
        == 5
    )

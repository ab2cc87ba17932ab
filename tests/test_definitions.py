"""Test that every query returns its declared schema and matches its SQL definition, if any."""

import pytest

from innkeep.catalog import discover_jobs
from innkeep.definitions import load_sql_definitions
from innkeep.operators.components import connected_components
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    run_in_parallel,
    settings,
)
from tests.support.hotels import make_dirty_hotel, write_hotel
from tests.support.result_types import RESULT_TYPES

JOBS = discover_jobs()
DEFINITIONS = {
    name: sql for name, sql in load_sql_definitions().items() if name in JOBS
}


@pytest.fixture(scope="module", params=["sample", "messy", "messy_at_scale", "empty"])
def results(request, spark, sample, messy, tmp_path_factory):
    """Return the source directory and, for each job, a future with its dtypes and rows."""
    source_dir, spark_conf = {"sample": sample, "messy": messy}.get(request.param), {}
    if request.param == "empty":
        source_dir = write_hotel(tmp_path_factory.mktemp("empty"))
    if request.param == "messy_at_scale":
        source_dir = write_hotel(
            tmp_path_factory.mktemp("messy"), **make_dirty_hotel(seed=2)
        )
        spark_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    def run_job(name):
        df = JOBS[name](spark, source_dir)
        return df.dtypes, collect_rows(df)

    job_names = DEFINITIONS | RESULT_TYPES if request.param == "empty" else DEFINITIONS
    with settings(spark, spark_conf):
        return source_dir, run_in_parallel(run_job, job_names)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(results, name):
    source_dir, futures = results
    dtypes, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(source_dir, DEFINITIONS[name])
    assert [column for column, _ in dtypes] == expected_columns
    assert_same_rows(rows, expected_rows)


def test_jobs_return_declared_schemas(results):
    _, futures = results
    job_names = futures.keys() & RESULT_TYPES.keys()
    schemas = {
        name: ", ".join(map(" ".join, futures[name].result()[0])) for name in job_names
    }
    assert schemas == {name: RESULT_TYPES[name] for name in job_names}


@pytest.mark.parametrize(
    "name",
    ["duplicate_person_groups", "overbooking_clusters", "move_reservation_rooms"],
)
def test_connected_components_using_only_graph_contraction(
    spark, messy, monkeypatch, name
):
    monkeypatch.setattr(connected_components, "__defaults__", (0,))
    assert_same_rows(
        collect_rows(JOBS[name](spark, messy)), run_sql(messy, DEFINITIONS[name])[1]
    )

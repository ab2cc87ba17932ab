"""Tests for the command-line interface."""

from datetime import date

import pytest

from innkeep.catalog import discover_jobs
from innkeep.cli import main
from innkeep.plans.reports.requests import available_rooms
from innkeep.sources.tables import Store
from tests.support.compare import assert_same_rows, collect_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_report(spark, sample, target):
    options = ["--arrival", "2023-05-01", "--departure", "2023-05-02", "--people", "1"]
    main(["available_rooms", str(sample), *options, "--output", str(target)])
    expected_df = available_rooms(
        spark, sample, date(2023, 5, 1), date(2023, 5, 2), people=1
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(target))), collect_rows(expected_df)
    )


def test_write_job_requires_target(spark, sample, target, capsys):
    with pytest.raises(SystemExit):
        main(["add_rooms", str(sample)])
    main(["add_rooms", str(sample), "--target", str(target)])
    assert "accepted" in capsys.readouterr().out
    assert "room" in Store(spark, target).published


def test_sql_command_queries_base_tables_and_job_outputs(spark, sample, target, capsys):
    main(["add_services", str(sample), "--target", str(target), "--show", "0"])
    statement = """SELECT concat(count(*), ' added')
                   FROM Service s, insert_hotel_service_decisions d
                   WHERE s.service_id = d.service_id"""
    main(["sql", str(target), "--statement", statement, "--explain"])
    before, after = (
        Store(spark, path)["hotel_service"].count() for path in (sample, target)
    )
    stdout = capsys.readouterr().out
    assert after > before and f"{after - before} added" in stdout
    assert "Physical Plan" in stdout

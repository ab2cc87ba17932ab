"""Test that results are unchanged when Spark recomputes shuffle output after losing a host."""

import pytest

from innkeep.catalog import discover_jobs
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name", ["customer_reservations", "customer_ledger", "repack_rooms"]
)
def test_salted_and_split_plans_are_deterministic_after_shuffle_loss(
    spark, sample, name
):
    result_df = discover_jobs()[name](spark, sample)
    original_rows = collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    assert original_rows
    assert_same_rows(collect_rows(result_df), original_rows)

"""Helpers for creating, combining and comparing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def has_same_keys(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str]
) -> bool:
    """Return whether two DataFrames have the same set of keys. Keys must be unique in each."""
    all_keys = left.select(*key_columns).union(right.select(*key_columns))
    return all_keys.groupBy(*key_columns).count().filter("count = 1").isEmpty()

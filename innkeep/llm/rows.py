"""Shared DataFrame helpers for deduplicating by id and processing Arrow batches in slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innkeep.sources.scratch import materialize, scratch_scope

# Approximate amount of text a task processes at a time. A longer text is still processed whole.
SLICE_BYTES = 2 << 20
# Spark keeps several off-heap copies of each batch, so use less than the 64 MiB default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_valid_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(column(name).cast("string"))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The row with the greatest JSON representation is kept, so the result is deterministic. Only the
    ids are shuffled to check for duplicates.
    """
    df = df.where(column(id_column).isNotNull())
    id_counts = df.groupBy(id_column).agg(F.count("*").alias("_rows"))
    duplicate_ids = materialize(id_counts.where("_rows > 1").select(id_column))
    if duplicate_ids.isEmpty():
        return df
    row_struct = F.struct(*map(column, df.columns))
    duplicate_groups = df.join(duplicate_ids, id_column, "left_semi").groupBy(id_column)
    deduplicated_df = duplicate_groups.agg(
        F.max_by(row_struct, F.to_json(row_struct)).alias("_row")
    ).select("_row.*")
    return deduplicated_df.unionByName(df.join(duplicate_ids, id_column, "left_anti"))


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then clean up its intermediate tables and shuffle files."""
    outer_context = copy_context()
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with scratch_scope(spark), session_setting(spark, cleanup_key, True):
        return outer_context.run(materialize, build())


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily override a Spark config, unless another block has already set the same value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != str(value).lower():
            spark.conf.set(name, previous_value)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so the strings or lists in each slice's first column total about `size`."""
    for batch in batches:
        first_column = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        slice_ids = (
            np.cumsum(np.asarray(length_fn(first_column).fill_null(0)), dtype=np.int64)
            // size
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame, func: Callable[..., Sequence], schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Map each slice of rows to any number of output rows. `func` takes and returns columns."""
    load_func = _broadcast_function(df.sparkSession, func, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        apply_func = load_func()
        return (apply_func(batch.columns) for batch in slice_batches(batches, size))

    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `func` to slices of `inputs`.

    Existing columns with the same names are replaced. All other columns pass through unchanged.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in added_schema.names
    ]
    selected_cols = [*inputs, *map(column, passthrough_cols)]
    input_df = df.select(*(col.alias(f"_{i}") for i, col in enumerate(selected_cols)))
    load_func = _broadcast_function(df.sparkSession, func, schema)
    num_inputs = len(inputs)
    output_schema = StructType([*input_df.schema[num_inputs:], *added_schema])
    output_names = output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        apply_func = load_func()
        for batch in slice_batches(batches, size):
            computed = apply_func(batch.columns[:num_inputs])
            yield pa.record_batch(
                [*batch.columns[num_inputs:], *computed.columns], output_names
            )

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def _broadcast_function(
    spark: SparkSession, func: Callable[..., Sequence], schema: str
) -> Callable:
    """Broadcast a function, including any model it captures, and return a loader for it.

    As a side effect, this lowers the session's Arrow batch size unless it is already configured.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))
    broadcast_func = spark.sparkContext.broadcast(cloudpickle.dumps(func))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def load() -> Callable[[Sequence[pa.Array]], pa.RecordBatch]:
        loaded_func = pickle.loads(broadcast_func.value)
        return lambda columns: pa.record_batch(
            list(loaded_func(*columns)), schema=arrow_schema
        )

    return load

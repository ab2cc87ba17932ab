"""Validate date changes to stays in entry order, so that no stay ends before it begins.

Whether a new arrival date is valid depends on the departure date set by earlier entries, and vice
versa, which cannot be expressed as a window function. Stays are independent, so the entries are
partitioned and sorted by stay and replayed sequentially. A stay with a very large number of entries
is split into chunks (the `piece` column) that run in parallel, each from speculative initial dates.
A chunk is rerun if those dates turn out to be wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.ordered import running_row_number, with_running_aggregates
from innkeep.sources.scratch import materialize

STEPS_PER_CHUNK = 100_000

_CHUNK_KEYS = ["reservation_id", "piece"]


def find_inverted_date_changes(
    stays: DataFrame, changes: DataFrame, piece_size: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Return the `entry_id` of each change rejected because it would put arrival after departure.

    Both inputs have `reservation_id`, `arrival` and `departure`. In a change, a null date means
    "leave unchanged". In a stay, a null date places no constraint on the other date.
    """
    dates = F.array(F.unix_date("arrival"), F.unix_date("departure"))
    steps = changes.select("reservation_id", "entry_id", dates.alias("wanted"))
    steps = with_running_aggregates(
        steps, ["reservation_id"], ["entry_id"], piece=running_row_number()
    )
    steps = materialize(steps.withColumn("piece", F.ceil(F.col("piece") / piece_size)))
    stored_dates = stays.select("reservation_id", dates.alias("first"))
    stale_chunks = (
        steps.select(*_CHUNK_KEYS).distinct().join(stored_dates, "reservation_id")
    )

    step_results = _replay_steps(steps.join(stale_chunks, _CHUNK_KEYS))
    prev_final_dates = F.lag("last").over(
        Window.partitionBy("reservation_id").orderBy("piece")
    )
    while True:
        step_results = materialize(step_results)
        final_states = step_results.groupBy(*_CHUNK_KEYS, "first").agg(
            F.max_by("after", "entry_id").alias("last")
        )
        mismatched = final_states.withColumn("handed_on", prev_final_dates).filter(
            "handed_on != first"
        )
        stale_chunks = materialize(
            mismatched.selectExpr(*_CHUNK_KEYS, "handed_on AS first")
        )
        if stale_chunks.isEmpty():
            return step_results.filter("refused").select("entry_id")
        replayed = _replay_steps(steps.join(stale_chunks, _CHUNK_KEYS))
        step_results = step_results.join(
            stale_chunks, _CHUNK_KEYS, "left_anti"
        ).unionByName(replayed)


def _replay_steps(steps: DataFrame) -> DataFrame:
    sorted_steps = steps.repartition(*_CHUNK_KEYS).sortWithinPartitions(
        *_CHUNK_KEYS, "entry_id"
    )
    schema = sorted_steps.withColumns(
        {"after": F.col("first"), "refused": F.lit(False)}
    ).schema
    return sorted_steps.mapInArrow(_replay_step_batches, schema)


def _replay_step_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_chunk, dates = None, None
    for batch in batches:
        dates_after, rejected = [], []
        columns = (
            batch[name].to_pylist() for name in ("first", "wanted", *_CHUNK_KEYS)
        )
        for initial_dates, requested_dates, *chunk in zip(*columns):
            if chunk != current_chunk:
                current_chunk, dates = chunk, initial_dates
            new_dates = [
                old if new is None else new for old, new in zip(dates, requested_dates)
            ]
            rejected.append(None not in new_dates and new_dates[0] > new_dates[1])
            dates = dates if rejected[-1] else new_dates
            dates_after.append(dates)
        batch = batch.append_column("after", pa.array(dates_after, batch["first"].type))
        yield batch.append_column("refused", pa.array(rejected, pa.bool_()))

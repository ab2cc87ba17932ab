"""Apply ordered, state-dependent steps to a set of (`owner`, `item`) links.

Whether a move succeeds depends on every earlier move by the same owner, which cannot be expressed
as a join or window function. Owners are independent, so the steps are partitioned and sorted by
owner and each task replays its partition sequentially.

An owner with a very large number of steps is split into chunks (the `piece` column) that run in
parallel, each from a speculative initial state. A chunk is rerun whenever the preceding chunks
produce a different state than it assumed. The state after many moves rarely depends on the initial
state, so two passes usually suffice; in the worst case, the chunks converge one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innkeep.operators.components import connected_components
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join, with_exists_flag
from innkeep.operators.ordered import (
    as_of_join,
    running_row_number,
    with_running_aggregates,
)
from innkeep.operators.skew import is_tiny, materialize_if_large
from innkeep.schema import MIN_ENTRY_ID
from innkeep.sources.scratch import materialize

STEPS_PER_CHUNK = 100_000

_LINK_KEYS = ["owner", "item"]
_CHUNK_KEYS = ["owner", "piece"]


def apply_moves(
    links: DataFrame, steps: DataFrame, piece_size: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Evaluate the steps in `entry_id` order, with the distinct `links` as the initial state.

    A step links its `owner` to `new_item`, as an additional link if `adds` is true and otherwise
    replacing `item`. Returns the steps with two extra columns:

    found: the step is an addition, or the owner was linked to the old item at that point.
    applied: `found` and `allowed` are true, and the new item equals the old one or was not
        already linked.
    """
    hot_owners = (
        steps.groupBy("owner")
        .count()
        .filter(F.col("count") > piece_size)
        .select("owner")
    )
    needs_chunking = not is_tiny(steps) and not hot_owners.isEmpty()
    if needs_chunking:
        numbered = with_running_aggregates(
            steps, ["owner"], ["entry_id"], piece=running_row_number()
        )
        steps = materialize(
            numbered.withColumn("piece", F.ceil(F.col("piece") / piece_size))
        )
    else:
        steps = steps.withColumn("piece", F.lit(1))

    referenced_links = steps.select(
        *_CHUNK_KEYS, F.explode(F.array("item", "new_item")).alias("item")
    )
    initial_state = with_exists_flag(
        referenced_links.dropna().distinct(), links.select(*_LINK_KEYS), "held"
    )
    if needs_chunking:
        initial_state = materialize(
            with_exists_flag(initial_state, materialize(hot_owners), "is_busy")
        )
        initial_state = union_all(
            [
                initial_state.filter("NOT is_busy"),
                _resolve_initial_state(initial_state.filter("is_busy"), steps),
            ]
        )
    return materialize(_replay_steps(initial_state, steps).drop("piece"))


def build_link_history(links: DataFrame, step_results: DataFrame) -> DataFrame:
    """Return the validity interval of every link that was stored or created by an applied step.

    `since` is the entry that created the link. `ended` is the entry that replaced it, or null if
    the link is still active.
    """
    stored_links = links.select(*_LINK_KEYS, F.lit(MIN_ENTRY_ID).alias("since"))
    link_ends = _get_link_ends(step_results).select(
        *_LINK_KEYS, "since", F.col("entry_id").alias("ended")
    )
    return stored_links.union(_get_link_starts(step_results)).join(
        materialize_if_large(link_ends), [*_LINK_KEYS, "since"], "left"
    )


def build_link_lineage(step_results: DataFrame) -> DataFrame:
    """Return the final state of each moved link, with its `origin` item and number of `moves`."""
    return (
        _assign_lineage_ids(step_results)
        .groupBy("owner", "trail")
        .agg(
            F.max_by("new_item", "entry_id").alias("item"),
            F.min_by("item", "entry_id").alias("origin"),
            F.count("*").alias("moves"),
        )
        .drop("trail")
    )


def trace_move_origins(step_results: DataFrame) -> DataFrame:
    """Return each applied move with its `origin`, the link's item before its first move."""
    moves = materialize(_assign_lineage_ids(step_results))
    origins = moves.groupBy("trail").agg(F.min_by("item", "entry_id").alias("origin"))
    return lookup_join(moves, origins, "trail").select("entry_id", "new_item", "origin")


def _assign_lineage_ids(step_results: DataFrame) -> DataFrame:
    """Return the applied moves with a lineage id (`trail`) shared by successive moves of a link."""
    moves = materialize_if_large(_get_link_ends(step_results))
    edges = moves.filter(F.col("since") > MIN_ENTRY_ID).selectExpr(
        "since AS a", "entry_id AS b"
    )
    lineage_ids = connected_components(edges).toDF("entry_id", "trail")
    return moves.join(lineage_ids, "entry_id", "left").withColumn(
        "trail", F.ifnull("trail", "entry_id")
    )


def _get_link_starts(step_results: DataFrame) -> DataFrame:
    return step_results.filter("applied").selectExpr(
        "owner", "new_item AS item", "entry_id"
    )


def _get_link_ends(step_results: DataFrame) -> DataFrame:
    """Return the applied moves, with `since` set to the entry that created the replaced link."""
    moves = step_results.filter("applied AND NOT adds").select(
        "entry_id", *_LINK_KEYS, "new_item"
    )
    moves = as_of_join(moves, _get_link_starts(step_results), _LINK_KEYS, "since")
    return moves.withColumn("since", F.coalesce("since.entry_id", F.lit(MIN_ENTRY_ID)))


def _resolve_initial_state(initial_state: DataFrame, steps: DataFrame) -> DataFrame:
    """Iteratively update `held` from the link's stored state to its state at the chunk's start."""
    prior_chunks = (
        Window.partitionBy(*_LINK_KEYS)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_active = F.coalesce(F.max("effect").over(prior_chunks)["stands"], "stored")
    initial_state = initial_state.select(
        *_CHUNK_KEYS, "item", "held", F.col("held").alias("stored")
    )
    stale_links, final_states = initial_state, None
    while not stale_links.isEmpty():
        stale_chunks = materialize(stale_links.select(*_CHUNK_KEYS).distinct())
        replayed = _replay_steps(
            *(
                lookup_join(df, stale_chunks, _CHUNK_KEYS, "left_semi")
                for df in (initial_state, steps)
            )
        )
        unchanged = (
            []
            if final_states is None
            else [lookup_join(final_states, stale_chunks, _CHUNK_KEYS, "left_anti")]
        )
        final_states = materialize(
            union_all([_get_final_link_states(replayed), *unchanged])
        )
        initial_state = materialize(
            initial_state.join(final_states, [*_CHUNK_KEYS, "item"], "left")
            .withColumns({"guessed": F.col("held"), "held": is_active})
            .drop("effect")
        )
        stale_links = initial_state.filter("held != guessed")
    return initial_state


def _get_final_link_states(step_results: DataFrame) -> DataFrame:
    """For each chunk and link it changed, return whether the link ends up active (`stands`)."""
    changes = step_results.filter("applied").selectExpr(
        *_CHUNK_KEYS,
        "entry_id",
        "stack(2, item, false, new_item, true) AS (item, stands)",
    )
    latest_change = F.max(F.struct("entry_id", "stands")).alias("effect")
    return changes.groupBy(*_CHUNK_KEYS, "item").agg(latest_change)


def _replay_steps(initial_state: DataFrame, steps: DataFrame) -> DataFrame:
    """Replay each chunk from its initial links (`held`), which are sorted ahead of its steps."""
    df = union_all(
        [steps, initial_state.filter("held").select(*_CHUNK_KEYS, "item")]
    ).select(
        *steps.columns,
        F.struct(*_CHUNK_KEYS).cast("string").alias("_piece"),
        F.col("item").cast("string").alias("_item"),
        F.col("new_item").cast("string").alias("_new_item"),
    )
    df = df.repartition("_piece").sortWithinPartitions(
        "_piece", F.asc_nulls_first("entry_id")
    )
    schema = (
        StructType(list(df.schema)).add("found", "boolean").add("applied", "boolean")
    )
    return df.mapInArrow(_replay_step_batches, schema).select(
        *steps.columns, "found", "applied"
    )


def _replay_step_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ("_piece", "entry_id", "_item", "_new_item", "adds", "allowed")
    current_chunk, linked_items = None, set()
    for batch in batches:
        found, applied = [], []
        for row in zip(*(batch[name].to_pylist() for name in columns)):
            chunk, entry_id, item, new_item, is_add, is_allowed = row
            if chunk != current_chunk:
                current_chunk, linked_items = chunk, set()
            if entry_id is None:
                linked_items.add(item)
                continue
            found.append(is_add or item in linked_items)
            applied.append(
                found[-1]
                and is_allowed
                and (new_item == item or new_item not in linked_items)
            )
            if applied[-1]:
                linked_items.discard(item)
                linked_items.add(new_item)
        steps = batch.filter(batch["entry_id"].is_valid())
        steps = steps.append_column("found", pa.array(found, pa.bool_()))
        yield steps.append_column("applied", pa.array(applied, pa.bool_()))

"""Replay persons with their roles, room types with their rooms, and the service catalogue."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.operators import outcomes
from innkeep.operators.frames import has_same_keys, union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import with_running_aggregates, total
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk.deletes import BLOCKED_OUTCOME_BY_ROLE
from innkeep.plans.replay.timelines import (
    LifespanTable,
    Segment,
    VersionedTable,
    get_referenced_keys,
    require_parents,
)
from innkeep.schema import MAX_ENTRY_ID, MIN_ENTRY_ID, TABLES
from innkeep.session import map_concurrently
from innkeep.sources.scratch import materialize

# For each root table: the child tables whose rows block its deletes, and the resulting outcome.
BLOCKING_CHILD_TABLES = {
    "person": BLOCKED_OUTCOME_BY_ROLE,
    "room_type": {"room": "blocked"},
    "hotel_service": {},
}


def replay_register(
    segment: Segment, name: str
) -> dict[str, LifespanTable | VersionedTable]:
    """Replay a root table and the child tables that can block its deletes; return their timelines.

    A delete succeeds only if no child references the row, and a child can be inserted only before
    that delete. This circular dependency is resolved by fixed-point iteration: assume all deletes
    fail, then recompute children and deletes alternately until they converge. Entries affect only
    later entries, so each iteration resolves a longer prefix of the log; two nearly always suffice.
    Iterations process only the stored rows that entries reference, and after the first, only the
    children inserted under a parent assumed to be deleted.
    """
    spark = segment.spark
    children = list(BLOCKING_CHILD_TABLES[name])
    inserted = segment.issue_keys(name, segment.inserts(name))
    all_parents = LifespanTable(
        TABLES[name],
        segment.births(name, inserted).withColumn("until", F.lit(MAX_ENTRY_ID)),
    )
    delete_requests = materialize(all_parents.assess_deletes(segment.deletes(name)))
    key = TABLES[name].id
    foreign_keys = {child: TABLES[child].foreign_keys[0] for child in children}

    def load_child_inputs(
        child: str,
    ) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
        readers = {
            "insert": segment.inserts,
            "update": segment.updates,
            "delete": segment.deletes,
        }
        entries = {verb: read(child) for verb, read in readers.items()}
        stored = segment.tables[child]
        child_key = TABLES[child].id
        counts = stored.groupBy(foreign_keys[child].name).agg(
            F.lit(MIN_ENTRY_ID), F.count("*")
        )
        counts = _named(counts.toDF(key, "entry_id", child), key, [delete_requests])
        return _named(stored, child_key, entries.values()), entries, counts

    child_inputs = map_concurrently(spark, load_child_inputs, children)
    referenced_parent_keys = (
        entries["insert"].select(F.col(foreign_keys[child].name).alias(key))
        for child, (_, entries, _) in child_inputs.items()
    )
    parents = replace(
        all_parents,
        rows=_named(all_parents.rows, key, [delete_requests, *referenced_parent_keys]),
    )
    stored_counts = [counts for *_, counts in child_inputs.values()]

    def replay_child(
        parent: LifespanTable, child: str, key_filter: DataFrame | None = None
    ) -> VersionedTable:
        (stored, entries, _), foreign_key = child_inputs[child], foreign_keys[child]
        if key_filter is not None:
            stored = _filter_by_keys(stored, key_filter)
            entries = {
                verb: _filter_by_keys(df, key_filter) for verb, df in entries.items()
            }
        inserts = require_parents(
            parent.at(entries["insert"], foreign_key.name), [foreign_key]
        )
        return VersionedTable.replay(
            TABLES[child], stored, entries | {"insert": inserts.drop(name)}
        )

    is_deleted = F.col("outcome") == outcomes.DELETED
    initial_timelines = map_concurrently(
        spark, partial(replay_child, parents), children
    )

    def recompute_child(deletes: DataFrame, child: str) -> VersionedTable:
        timeline = initial_timelines[child]
        child_key = TABLES[child].id
        fk_column = foreign_keys[child].name
        _, entries, _ = child_inputs[child]
        deleted_parents = (
            deletes.filter(is_deleted).select(key, "entry_id").toDF(fk_column, "ended")
        )
        inserts = lookup_join(
            entries["insert"].filter(outcomes.is_undecided()),
            deleted_parents,
            fk_column,
            "inner",
        )
        affected_keys = materialize(
            inserts.filter("entry_id > ended").select(child_key).distinct()
        )
        if affected_keys.isEmpty():
            return timeline
        recomputed = replay_child(parents.ended_by(deletes), child, affected_keys)
        unchanged = lookup_join(timeline.events, affected_keys, child_key, "left_anti")
        return replace(
            timeline, events=materialize(union_all([recomputed.events, unchanged]))
        )

    assumed_deletes, timelines = delete_requests, initial_timelines
    while True:
        count_deltas = [
            *stored_counts,
            *(_get_child_count_deltas(t, key) for t in timelines.values()),
        ]
        deletes = _validate_deletes(
            _with_child_counts(delete_requests, name, count_deltas), name
        )
        successful_deletes = (
            df.filter(is_deleted) for df in (assumed_deletes, deletes)
        )
        if not children or has_same_keys(*successful_deletes, ["entry_id"]):
            break
        assumed_deletes, previous_timelines = deletes, timelines
        timelines = map_concurrently(
            spark, partial(recompute_child, assumed_deletes), children
        )
        if all(timelines[child] is previous_timelines[child] for child in children):
            break

    timelines = {
        child: replace(t, stored=segment.tables[child])
        for child, t in timelines.items()
    }
    segment.record(inserted, "insert", name)
    segment.record(deletes, "delete", name)
    for child, timeline in timelines.items():
        segment.record(timeline.decisions(), F.col("verb"), child)
    timelines[name] = all_parents.ended_by(deletes)
    segment.final.update(
        {table: timeline.survivors() for table, timeline in timelines.items()}
    )
    return timelines


def _named(df: DataFrame, key: str, entries: Iterable[DataFrame]) -> DataFrame:
    """Return the rows whose key is referenced by any of the entries."""
    return materialize_if_large(
        df.join(get_referenced_keys(key, entries), key, "left_semi")
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join to the distinct `keys`, materializing so Spark knows the result is small."""
    return materialize(lookup_join(df, keys, keys.columns, "left_semi"))


def _with_child_counts(
    requests: DataFrame, name: str, deltas: list[DataFrame]
) -> DataFrame:
    """Add `in_<child>`, the number of child rows referencing the parent as of each delete request."""
    if not deltas:
        return requests
    key = TABLES[name].id
    matched_deltas = lookup_join(
        union_all(deltas), requests.select(key).distinct(), key, "inner"
    )
    events = materialize_if_large(
        union_all([requests.withColumn("is_request", F.lit(True)), matched_deltas])
    )
    count_cols = {
        f"in_{child}": total(coalesce_zero(child))
        for child in BLOCKING_CHILD_TABLES[name]
    }
    with_counts = with_running_aggregates(
        events, [key], ["entry_id"], **count_cols
    ).filter("is_request")
    return materialize_if_large(with_counts.select(*requests.columns, *count_cols))


def _get_child_count_deltas(child: VersionedTable, key: str) -> DataFrame:
    """Return the change in a parent's child count for each applied insert (+1) or delete (-1)."""
    (foreign_key,) = child.table.foreign_keys
    applied = child.decisions().filter(
        ~outcomes.is_rejected() & (F.col("verb") != "update")
    )
    delta = F.when(F.col("verb") == "insert", 1).otherwise(-1)
    deltas = applied.select(foreign_key.name, "entry_id", delta)
    return deltas.toDF(key, "entry_id", child.table.name)


def _validate_deletes(requests: DataFrame, name: str) -> DataFrame:
    """Accept a row's first delete request made while it has no children.

    Later requests are rejected because the row no longer exists.
    """
    key = TABLES[name].id
    child_count = sum(
        (F.col(f"in_{child}") for child in BLOCKING_CHILD_TABLES[name]), F.lit(0)
    )
    unblocked_by_key = requests.filter(
        outcomes.is_undecided() & (child_count < 1)
    ).groupBy(key)
    decisions = lookup_join(
        requests, unblocked_by_key.agg(F.min("entry_id").alias("ended")), key
    )
    decisions = outcomes.refuse_absent(decisions, F.col("ended") < F.col("entry_id"))
    for child, outcome in BLOCKING_CHILD_TABLES[name].items():
        reason = F.when(F.col(f"in_{child}") > 0, f"{child} still refers to it")
        decisions = outcomes.reject(decisions, outcome, reason)
    decisions = outcomes.accept_remaining(decisions, outcomes.DELETED)
    return materialize(decisions.select("entry_id", key, "outcome", "reason"))

"""Parallel first-come, first-served admission of booking requests.

A request is blocked if its room is held on its arrival or departure date, or if its customer holds
a duplicate stay (`TWIN`): one with the same arrival and departure in any room. Each granted request
can block later ones, and duplicate stays create dependencies across rooms, so no single partition
key splits the requests into independent groups.

Requests are therefore resolved iteratively. Each pass scans every room's requests in order and
grants those that no pending request can block. Requests blocked by these grants are removed, and
the next pass processes the rest. Requests for the same room and dates are aggregated into one
*queue* before the scan, so the rows per room are bounded by the calendar even for a hot room.

Passes continue only while the backlog is large and keeps halving, so in total they read it at most
twice. The remaining requests are split into *conflict groups* (`chain`): connected components of
requests linked by a shared room-day or duplicate stay. Groups are independent, so they are replayed
in parallel.

A large group is split into *chunks* (`piece`) that run speculatively in parallel, each with assumed
initial holds. A chunk is rerun whenever the grants of earlier chunks invalidate that assumption. In
the worst case the chunks converge one at a time.

Each hold is active from entry `since` to entry `until`, so logs with deletes are also supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.periods import (
    BLOCK_BITS,
    date_to_bins,
    date_range_to_bins,
    overlaps_date_range,
)
from innkeep.operators.calendar import get_date_bounds
from innkeep.operators.components import connected_components
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import (
    running_max,
    running_row_number,
    with_running_aggregates,
)
from innkeep.operators.skew import is_tiny, materialize_if_large, get_shuffle_partitions
from innkeep.schema import MAX_ENTRY_ID, MIN_ENTRY_ID
from innkeep.sources.scratch import materialize

# Reason codes for `blocked_by`; NOTHING means granted. If several apply, the lowest is used.
NOTHING, ROOM, TWIN = range(3)

REQUESTS_PER_CHUNK = 100_000

_DATE_COLUMNS = ["arrival", "departure"]
_REQUEST_COLUMNS = [
    "entry_id",
    "room_number",
    "customer_id",
    *_DATE_COLUMNS,
    "room_until",
    "stay_until",
]
# Identifies a resource a stay can hold: a room's date bin (`cell`) or a customer's pair of dates.
_RESOURCE_KEYS = ["holder", "cell", *_DATE_COLUMNS]
_CHUNK_KEYS = ["chain", "piece"]


@dataclass(frozen=True)
class Holds:
    """Held stays, with columns `arrival`, `departure`, `since` and `until`.

    `rooms` is keyed by `room_number` and `customers` by `customer_id`.
    """

    rooms: DataFrame
    customers: DataFrame


def find_blocked_requests(
    requests: DataFrame,
    existing_holds: Holds,
    known_conflicts: DataFrame | None = None,
    piece_size: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Return the `entry_id` and `blocked_by` reason (ROOM or TWIN) of each blocked request.

    Requests have `entry_id`, `room_number`, `customer_id`, `arrival` and `departure`. A request
    that is `valid` and not blocked is granted. It then holds its room until entry `room_until` and
    its customer's dates until entry `stay_until`. `known_conflicts` is the result of
    `find_blocked_by_holds` for any other holds.
    """
    date_bounds = get_date_bounds(requests)
    required_bins = _required_bins(*date_bounds)
    candidates = requests.select(*_REQUEST_COLUMNS, "valid")
    existing_holds = _restrict_holds_to_range(existing_holds, *date_bounds)
    skip_room_check = not is_tiny(requests) and existing_holds.rooms.isEmpty()
    bins_to_check = F.array().cast("array<int>") if skip_room_check else required_bins
    conflicts = _find_conflicts(candidates, bins_to_check, existing_holds)
    conflicts = (
        conflicts if known_conflicts is None else conflicts.union(known_conflicts)
    )
    blocked_dfs, backlog_sizes = [], []
    while True:
        with_status = materialize(
            candidates.join(
                _aggregate_conflicts_by_entry(conflicts), "entry_id", "left"
            )
        )
        blocked_dfs.append(with_status.filter(F.col("blocked_by") != NOTHING))
        candidates = _filter_contending_requests(with_status)
        pending = candidates.filter("valid")
        backlog_sizes.append(pending.count())
        if not _should_run_another_pass(
            backlog_sizes, get_shuffle_partitions(requests.sparkSession)
        ):
            break
        grants = _grant_safe_requests(pending, required_bins)
        conflicts = _find_conflicts(candidates, required_bins, _grants_to_holds(grants))
        conflicts = conflicts.union(grants.select("entry_id", F.lit(NOTHING)))
    if backlog_sizes[-1]:
        if backlog_sizes[-1] > piece_size:
            grants = _resolve_grants(
                materialize(
                    partition_by_conflict_group(pending, required_bins, piece_size)
                )
            ).select(*_REQUEST_COLUMNS)
        else:
            grants = materialize(
                _replay_requests(
                    partition_by_conflict_group(pending, required_bins, None)
                ).select(*_REQUEST_COLUMNS)
            )
        blocked_dfs.append(
            _find_conflicts(candidates, required_bins, _grants_to_holds(grants))
        )
    return _aggregate_conflicts_by_entry(union_all(blocked_dfs))


def find_blocked_by_holds(requests: DataFrame, holds: Holds) -> DataFrame:
    """Return the requests blocked by `holds`, regardless of the outcome of other requests."""
    date_bounds = get_date_bounds(requests)
    return _aggregate_conflicts_by_entry(
        _find_conflicts(
            requests,
            _required_bins(*date_bounds),
            _restrict_holds_to_range(holds, *date_bounds),
        )
    )


def _should_run_another_pass(backlog_sizes: list[int], num_tasks: int) -> bool:
    """Check that the backlog is still halving and is at least 1/`num_tasks` of its initial size."""
    *previous_sizes, remaining = backlog_sizes
    return (
        remaining > 0
        and remaining * num_tasks >= backlog_sizes[0]
        and all(2 * remaining <= size for size in previous_sizes)
    )


def _required_bins(min_date: Column, max_date: Column) -> Column:
    """Return the date bins of a request's arrival and departure.

    Block-level bins are included only if the overall date range is long enough to contain a block.
    """
    day_bins, block_bins = zip(*(date_to_bins(F.col(name)) for name in _DATE_COLUMNS))
    is_long_range = F.datediff(max_date, min_date) > 2**BLOCK_BITS
    return F.when(
        is_long_range, F.array_distinct(F.array(*day_bins, *block_bins))
    ).otherwise(F.array(*day_bins))


def _covered_bins() -> Column:
    return date_range_to_bins(F.col("arrival"), F.col("departure"))


def _restrict_holds_to_range(holds: Holds, min_date: Column, max_date: Column) -> Holds:
    """Return the distinct holds that overlap a date range, with room holds clipped to the range."""
    period_columns = [*_DATE_COLUMNS, "since", "until"]
    all_holds = union_all(
        [
            holds.rooms.select("room_number", *period_columns),
            holds.customers.select("customer_id", *period_columns),
        ]
    )
    all_holds = materialize_if_large(
        all_holds.filter(overlaps_date_range(min_date, max_date)).distinct()
    )
    clipped_dates = {
        "arrival": F.greatest("arrival", min_date),
        "departure": F.least("departure", max_date),
    }
    rooms = all_holds.filter("room_number IS NOT NULL").withColumns(clipped_dates)
    return Holds(rooms, all_holds.filter("customer_id IS NOT NULL"))


def _grants_to_holds(grants: DataFrame) -> Holds:
    grants = grants.withColumnRenamed("entry_id", "since")
    return Holds(
        *(
            grants.withColumnRenamed(name, "until")
            for name in ("room_until", "stay_until")
        )
    )


def _find_conflicts(
    requests: DataFrame, required_bins: Column, holds: Holds
) -> DataFrame:
    """Return one row for each resource that a request needs while an earlier stay holds it."""

    def to_resource_rows(
        rooms: DataFrame, bins: Column, customers: DataFrame, *extra_columns
    ) -> list[DataFrame]:
        room = F.col("room_number").alias("holder")
        customer = F.col("customer_id").alias("holder")
        return [
            rooms.select(room, F.explode(bins).alias("cell"), *extra_columns).dropna(),
            customers.select(customer, *_DATE_COLUMNS, *extra_columns).dropna(),
        ]

    since = F.col("since").alias("entry_id")
    held = to_resource_rows(
        holds.rooms, _covered_bins(), holds.customers, since, "until"
    )
    requested = to_resource_rows(requests, required_bins, requests, "entry_id")
    is_hold = F.col("until").isNotNull()
    timeline = with_running_aggregates(
        union_all([*requested, *held]),
        _RESOURCE_KEYS,
        ["entry_id", is_hold],
        # The number of distinct holds per resource is bounded by the calendar or by its requests.
        like=union_all(requested).withColumn("until", F.lit(None)),
        held_until=running_max(F.col("until")),
    )
    conflicts = timeline.filter(~is_hold & (F.col("held_until") > F.col("entry_id")))
    reason = F.when(F.col("cell").isNull(), TWIN).otherwise(ROOM)
    return conflicts.select("entry_id", reason.alias("blocked_by"))


def _aggregate_conflicts_by_entry(conflicts: DataFrame) -> DataFrame:
    return conflicts.groupBy("entry_id").agg(F.min("blocked_by").alias("blocked_by"))


def _filter_contending_requests(requests: DataFrame) -> DataFrame:
    """Keep requests that may still hit a room conflict, even if they can no longer be granted."""
    is_unblocked = F.col("blocked_by").isNull()
    remaining = requests.filter(is_unblocked | (F.col("blocked_by") == TWIN))
    return remaining.select(
        *_REQUEST_COLUMNS, (F.col("valid") & is_unblocked).alias("valid")
    )


def _grant_safe_requests(pending: DataFrame, required_bins: Column) -> DataFrame:
    """Scan each room and return the requests granted regardless of other requests' outcomes."""
    first_per_stay = (
        pending.groupBy("customer_id", *_DATE_COLUMNS)
        .agg(F.min("entry_id").alias("entry_id"))
        .select("entry_id", F.lit(True).alias("is_first_twin"))
    )
    head_columns = ("customer_id", "room_until", "stay_until")
    queues = pending.groupBy("room_number", *_DATE_COLUMNS).agg(
        F.min("entry_id").alias("entry_id"),
        F.max("entry_id").alias("last_in_queue"),
        *(F.min_by(column, "entry_id").alias(column) for column in head_columns),
    )
    queue_heads = (
        queues.join(first_per_stay, "entry_id", "left")
        .repartition("room_number")
        .sortWithinPartitions("room_number", "entry_id")
        .withColumns({"needs": required_bins, "covers": _covered_bins()})
    )
    return materialize(
        queue_heads.mapInArrow(_scan_rooms, queue_heads.schema).select(
            *_REQUEST_COLUMNS
        )
    )


def _scan_rooms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the requests that are safe to grant.

    For each date bin, track when its hold ends and the first entry at which a pending request
    could hold it.
    """
    columns = ["room_number", "entry_id", "needs", "covers", "room_until"]
    columns += ["last_in_queue", "is_first_twin"]
    current_room, held_until, uncertain_from = None, {}, {}
    for batch in batches:
        grant_mask = []
        for row in zip(*(batch[name].to_pylist() for name in columns)):
            (
                room,
                entry_id,
                required_bins,
                covered_bins,
                room_until,
                last_in_queue,
                is_first_for_stay,
            ) = row
            if room != current_room:
                current_room, held_until, uncertain_from = room, {}, {}
            free_from = max(
                entry_id,
                *[held_until.get(bin_id, MIN_ENTRY_ID) for bin_id in required_bins],
            )
            is_certain = (
                min(
                    [
                        uncertain_from.get(bin_id, MAX_ENTRY_ID)
                        for bin_id in required_bins
                    ]
                )
                >= entry_id
            )
            grant_mask.append(
                free_from == entry_id and bool(is_first_for_stay) and is_certain
            )
            if grant_mask[-1]:
                free_from = room_until
                for bin_id in covered_bins:
                    held_until[bin_id] = max(
                        room_until, held_until.get(bin_id, MIN_ENTRY_ID)
                    )
            # This request, or a later one in its queue, may still be granted in a later pass.
            if free_from <= last_in_queue:
                for bin_id in covered_bins:
                    uncertain_from[bin_id] = min(
                        free_from, uncertain_from.get(bin_id, MAX_ENTRY_ID)
                    )
        yield batch.filter(pa.array(grant_mask, pa.bool_()))


def partition_by_conflict_group(
    requests: DataFrame,
    required_bins: Column,
    piece_size: int | None = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Partition requests by conflict group (`chain`) and chunk (`piece`), sorted by `entry_id`.

    If `piece_size` is None, each group is a single chunk. Groups are the connected components of a
    graph in which each request links its customer's dates to its room's date bins. Node ids are
    hashes; a collision is harmless, as it only causes two groups to be processed as one.
    """
    stay_hash = F.xxhash64("customer_id", *_DATE_COLUMNS)
    df = requests.withColumns(
        {"needs": required_bins, "covers": _covered_bins(), "node": stay_hash}
    )
    request_bins = df.withColumn("cell", F.explode(F.array_union("needs", "covers")))
    components = connected_components(
        request_bins.selectExpr("node AS a", "xxhash64(room_number, cell) AS b")
    )
    df = lookup_join(df, components.withColumnRenamed("component", "chain"), "node")
    if piece_size is None:
        return _repartition_by_chunk(df.withColumn("piece", F.lit(1)))
    numbered = with_running_aggregates(
        materialize(df), ["chain"], ["entry_id"], piece=running_row_number()
    )
    return _repartition_by_chunk(
        numbered.withColumn("piece", F.ceil(F.col("piece") / piece_size))
    )


def _repartition_by_chunk(df: DataFrame) -> DataFrame:
    return df.repartition(*_CHUNK_KEYS).sortWithinPartitions(
        *_CHUNK_KEYS, F.asc_nulls_first("entry_id")
    )


def _resolve_grants(requests: DataFrame) -> DataFrame:
    """Return all grants, rerunning chunks until their initial holds match earlier chunks' grants.

    The first run assumes no initial holds. A chunk receives holds only for the resources it needs.
    """
    grants = materialize(_replay_requests(_repartition_by_chunk(requests)))
    initial_holds = _aggregate_by_resource(
        requests.filter("piece > 1"), "needs", F.min("entry_id").alias("asked")
    )
    stale_chunks = initial_holds = materialize(
        initial_holds.withColumn("held", F.lit(MIN_ENTRY_ID))
    )
    resource_window = Window.partitionBy(*_RESOURCE_KEYS).orderBy("piece")
    prior_until = F.max("until").over(
        resource_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    held_until = F.when(prior_until > F.col("asked"), prior_until).otherwise(
        MIN_ENTRY_ID
    )
    while not stale_chunks.isEmpty():
        granted_holds = _aggregate_by_resource(
            grants, "covers", F.max("until").alias("until")
        )
        combined = union_all([initial_holds, granted_holds]).withColumns(
            {"guessed": F.col("held"), "held": held_until}
        )
        initial_holds = materialize(combined.filter("asked IS NOT NULL").drop("until"))
        stale_chunks = materialize(
            initial_holds.filter("held != guessed").select(*_CHUNK_KEYS).distinct()
        )
        if not stale_chunks.isEmpty():
            rerun_input = lookup_join(
                union_all([requests, _initial_holds_to_stays(initial_holds)]),
                stale_chunks,
                _CHUNK_KEYS,
                "left_semi",
            )
            unchanged_grants = lookup_join(
                grants, stale_chunks, _CHUNK_KEYS, "left_anti"
            )
            grants = materialize(
                union_all(
                    [
                        _replay_requests(_repartition_by_chunk(rerun_input)),
                        unchanged_grants,
                    ]
                )
            )
    return grants


def _aggregate_by_resource(
    df: DataFrame, bins_column: str, agg_expr: Column
) -> DataFrame:
    """Aggregate by chunk and resource: the customer's dates and each room bin in `bins_column`."""
    room_exprs = [
        "room_number AS holder",
        f"explode({bins_column}) AS cell",
        "room_until AS until",
    ]
    customer_exprs = ["customer_id AS holder", *_DATE_COLUMNS, "stay_until AS until"]
    resources = union_all(
        df.selectExpr(*_CHUNK_KEYS, "entry_id", *exprs)
        for exprs in (room_exprs, customer_exprs)
    )
    return resources.groupBy(*_CHUNK_KEYS, *_RESOURCE_KEYS).agg(agg_expr)


def _initial_holds_to_stays(initial_holds: DataFrame) -> DataFrame:
    """Convert each resource `held` at the start of a chunk into a stay with no `entry_id`.

    Each row fills both the room and customer columns. Room holds have null dates and customer holds
    have a null bin, so the columns that do not apply never block a request.
    """
    room_exprs = [
        "holder AS room_number",
        "array(cell) AS covers",
        "held AS room_until",
    ]
    customer_exprs = ["holder AS customer_id", *_DATE_COLUMNS, "held AS stay_until"]
    return initial_holds.filter(F.col("held") > MIN_ENTRY_ID).selectExpr(
        *_CHUNK_KEYS, *room_exprs, *customer_exprs
    )


def _replay_requests(partitioned: DataFrame) -> DataFrame:
    return partitioned.mapInArrow(_replay_request_batches, partitioned.schema).select(
        *_CHUNK_KEYS, *_REQUEST_COLUMNS, "covers"
    )


def _replay_request_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the granted requests. Rows with a null `entry_id` are the chunk's initial holds."""
    columns = [
        *_CHUNK_KEYS,
        "entry_id",
        "room_number",
        "needs",
        "covers",
        "room_until",
        "stay_until",
    ]
    columns += ["customer_id", *_DATE_COLUMNS]
    current_chunk, held_until = None, {}
    for batch in batches:
        grant_mask = []
        for row in zip(*(batch[name].to_pylist() for name in columns)):
            chunk_key, stay_key = row[:2], row[8:]
            entry_id, room, required_bins, covered_bins, room_until, stay_until = row[
                2:8
            ]
            if chunk_key != current_chunk:
                current_chunk, held_until = chunk_key, {}
            resources = [stay_key, *((room, bin_id) for bin_id in required_bins or ())]
            is_free = (
                held_until.get(resource, MIN_ENTRY_ID) <= entry_id
                for resource in resources
            )
            grant_mask.append(entry_id is not None and all(is_free))
            if entry_id is None or grant_mask[-1]:
                held_until[stay_key] = stay_until
                for bin_id in covered_bins:
                    held_until[room, bin_id] = max(
                        room_until, held_until.get((room, bin_id), MIN_ENTRY_ID)
                    )
        yield batch.filter(pa.array(grant_mask, pa.bool_()))

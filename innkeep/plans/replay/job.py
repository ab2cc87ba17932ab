"""Resumable job that replays the desk log."""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.billing.balances import AMOUNT_COLUMNS
from innkeep.plans.desk.booking import get_max_reservation_id
from innkeep.plans.desk.steps import build_decision_change, get_unprocessed_entries
from innkeep.plans.replay import accounts
from innkeep.plans.replay.registers import BLOCKING_CHILD_TABLES, replay_register
from innkeep.plans.replay.stays import replay_stays
from innkeep.plans.replay.timelines import Segment
from innkeep.schema import MAX_ENTRY_ID, MIN_ENTRY_ID, TABLES
from innkeep.session import map_concurrently, run_concurrently
from innkeep.sources.log import is_entry
from innkeep.sources.scratch import materialize, scratch_scope
from innkeep.sources.tables import Change, Source, Store, Target, open_store

# Each segment rewrites the tables, so keep the segment count low even for a long log.
ENTRIES_PER_SEGMENT = 50_000_000
MAX_SEGMENTS = 8

CALL_VERBS = ("book", "balance")
# Supported entities for each of the other verbs.
ENTITIES_BY_VERB = {
    "insert": list(TABLES),
    "update": [
        "hotel_customer",
        "room",
        "payment",
        "service_customer",
        "reservation_room",
    ],
    "delete": [
        name
        for name, table in TABLES.items()
        if not table.is_link and name != "payment"
    ],
}

_DETAIL_COLUMNS = ["new_id", "booked_total", *AMOUNT_COLUMNS]


def replay_desk_log(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    through: int | None = None,
    segments: int | None = None,
) -> DataFrame:
    """Replay the whole log of inserts, updates, deletes, bookings and enquiries in entry order.

    Every entry sees the effects of all earlier ones, under the same rules and with the same
    outcomes as in the individual desk jobs. Entries of an unknown kind are marked `unsupported`.
    Generated keys are never reused, and stored link rows are deduplicated.

    The log is processed in `segments` batches, each published as one change set with all eleven
    tables, so an interrupted run resumes after the last published segment. `through` is the last
    entry id to process (inclusive).

    Returns each entry's `outcome` and, if rejected, the `reason`. Where applicable, it also has the
    generated key (`new_id`), a booking's `booked_total`, and an enquiry's amounts as of that entry.
    """
    store = open_store(spark, source, target)
    log = store["desk_log"].filter(
        F.col("entry_id") <= (MAX_ENTRY_ID if through is None else through)
    )
    with scratch_scope(spark):
        pending = get_unprocessed_entries(store, log.distinct()).withColumn(
            "kind", _entry_kind()
        )
        pending = materialize(pending, filed_by="kind")
        if "replay_decisions" not in store.published or not pending.isEmpty():
            for entries in _split_into_segments(pending, segments):
                with scratch_scope(spark):
                    store.publish(_replay_segment(store, entries))
    return store["replay_decisions"]


def _split_into_segments(entries: DataFrame, segments: int | None) -> list[DataFrame]:
    """Split the entries into contiguous `entry_id` ranges with roughly equal row counts."""
    segments = segments or min(
        MAX_SEGMENTS, math.ceil(entries.count() / ENTRIES_PER_SEGMENT)
    )
    if segments <= 1:
        return [entries]
    probabilities = [i / segments for i in range(1, segments)]
    boundaries = {
        min(int(q), MAX_ENTRY_ID)
        for q in entries.approxQuantile("entry_id", probabilities, 0.01)
    }
    entry_id = F.col("entry_id")
    return [
        entries.filter((entry_id > lower) & (entry_id <= upper))
        for lower, upper in pairwise(sorted({MIN_ENTRY_ID, *boundaries, MAX_ENTRY_ID}))
    ]


def _is_call() -> Column:
    return F.col("verb").isin(*CALL_VERBS)


def _entry_kind() -> Column:
    """Return the entry kind, e.g. "book" or "insert_room", used for partition pruning."""
    predicates = (
        is_entry(verb) & F.col("entity").isin(names)
        for verb, names in ENTITIES_BY_VERB.items()
    )
    statement_kind = F.when(reduce(or_, predicates), F.concat_ws("_", "verb", "entity"))
    return F.when(_is_call(), F.col("verb")).otherwise(statement_kind)


def _open_segment(store: Store, entries: DataFrame) -> Segment:
    def get_last_key(name: str) -> int:
        high_water_mark = store.marks.get(f"last_{name}", MIN_ENTRY_ID)
        if name == "reservation":
            return max(high_water_mark, get_max_reservation_id(store))
        return max(high_water_mark, outcomes.get_max_key(store[name], TABLES[name]))

    identity_tables = [name for name, table in TABLES.items() if table.identity]
    return Segment(
        tables={name: store[name] for name in TABLES},
        log=entries,
        last_keys=map_concurrently(store.spark, get_last_key, identity_tables),
    )


def _replay_segment(store: Store, entries: DataFrame) -> Change:
    segment = _open_segment(store, entries)
    timelines_by_root = map_concurrently(
        store.spark, partial(replay_register, segment), BLOCKING_CHILD_TABLES
    )
    timelines = reduce(or_, timelines_by_root.values())
    customers = timelines["hotel_customer"]
    services = timelines["hotel_service"]
    _, *postings = run_concurrently(
        store.spark,
        lambda: accounts.replay_assignments(segment, timelines["personnel"], services),
        lambda: accounts.replay_orders(segment, customers, services),
        lambda: accounts.replay_payments(segment, customers),
        lambda: replay_stays(
            segment, customers, timelines["room"], timelines["room_type"]
        ),
    )
    accounts.answer_balance_enquiries(segment, timelines["person"], union_all(postings))

    decisions = _union_decisions(segment, entries)
    identity_table = F.when(_is_call(), "reservation").otherwise(F.col("entity"))
    max_new_ids = (
        decisions.dropna(subset=["new_id"]).groupBy(identity_table).max("new_id")
    )
    marks = {
        f"last_{name}": key
        for name, key in [*segment.last_keys.items(), *max_new_ids.collect()]
    }
    table_changes = Change(replace=segment.final, marks=marks)
    return table_changes | build_decision_change(
        "replay", entries.drop("kind"), decisions
    )


def _union_decisions(segment: Segment, entries: DataFrame) -> DataFrame:
    common_cols = ["entry_id", "verb", "entity", "outcome", "reason"]
    unsupported = outcomes.init_outcomes(entries.filter(F.col("kind").isNull()))
    unsupported = outcomes.reject(
        unsupported, "unsupported", F.lit("no such kind of entry")
    )
    decisions = union_all(
        df.select(
            *common_cols, *(name for name in _DETAIL_COLUMNS if name in df.columns)
        )
        for df in [*segment.decisions, unsupported]
    )
    # Bookings and enquiries ignore `entity`, but any supplied value is still reported.
    call_entities = entries.filter(F.col("kind").isin(*CALL_VERBS)).selectExpr(
        "entry_id", "entity AS sent"
    )
    if not (call_entities := call_entities.dropna()).isEmpty():
        decisions = lookup_join(
            decisions, materialize_if_large(call_entities), "entry_id"
        )
        decisions = materialize(
            decisions.withColumn("entity", F.coalesce("entity", "sent"))
        )
    return decisions.select(*common_cols, *_DETAIL_COLUMNS)

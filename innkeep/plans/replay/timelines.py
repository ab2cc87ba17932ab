"""Row lifespans and version history for point-in-time lookups during a replay.

The *state* of a row as of a log entry is a struct with `alive` (whether the row exists), `until`
(the entry that deletes it) and any requested value columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.rules import listing
from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import (
    as_of_join,
    running_max,
    lowest,
    with_running_aggregates,
)
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk import screening
from innkeep.schema import MAX_ENTRY_ID, MIN_ENTRY_ID, TABLES, Field, Table
from innkeep.sources.log import get_log_key_columns
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Tables

LIFETIME_ID_TYPE = "struct<id:bigint,until:bigint>"


@dataclass(frozen=True)
class Segment:
    """A contiguous range of the `log`, the `tables` at its start, and the last generated keys.

    Each replay stage adds its results to `decisions` and its output tables to `final`.
    """

    tables: Tables
    log: DataFrame
    last_keys: Mapping[str, int]
    decisions: list[DataFrame] = field(default_factory=list)
    final: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.log.sparkSession

    def entries(self, verb: str, entity: str | None = None) -> DataFrame:
        return self.log.filter(
            F.col("kind") == (f"{verb}_{entity}" if entity else verb)
        )

    def inserts(self, table_name: str) -> DataFrame:
        return materialize(
            screening.screen_inserts(
                self.entries("insert", table_name), TABLES[table_name]
            )
        )

    def updates(self, table_name: str) -> DataFrame:
        return materialize(
            screening.validate_updates(
                self.entries("update", table_name), TABLES[table_name]
            )
        )

    def deletes(self, table_name: str) -> DataFrame:
        keys = get_log_key_columns(TABLES[table_name])
        return outcomes.init_outcomes(
            self.entries("delete", table_name).select("entry_id", *keys)
        )

    def record(
        self, decisions: DataFrame, verb: str | Column, entity: str | Column | None
    ) -> None:
        """Record decisions with their verb and entity, which avoids a join back to the log."""
        kind_columns = {"verb": F.lit(verb), "entity": F.lit(entity).cast("string")}
        self.decisions.append(decisions.withColumns(kind_columns))

    def record_steps(self, decisions: DataFrame, entity: str) -> None:
        """Record the decisions for steps that add or move a table's links."""
        self.record(
            decisions, F.when(F.col("adds"), "insert").otherwise("update"), entity
        )

    def issue_keys(self, table_name: str, validated: DataFrame) -> DataFrame:
        """Accept undecided inserts and assign identity keys, copied to `new_id` for the decision.

        `validated` is read several times, so it should be materialized.
        """
        key = TABLES[table_name].id
        decisions = outcomes.accept_remaining(validated)
        accepted = decisions.filter(outcomes.is_accepted())
        with_keys = outcomes.assign_identity_keys(
            accepted, key, self.last_keys[table_name]
        )
        decisions = union_all(
            [materialize(with_keys), decisions.filter(~outcomes.is_accepted())]
        )
        return decisions.withColumn("new_id", F.col(key))

    def births(self, table_name: str, inserts: DataFrame) -> DataFrame:
        """Union a table's stored rows and accepted inserts, with the creating entry as `born`."""
        new_rows = inserts.filter(outcomes.is_accepted()).withColumnRenamed(
            "entry_id", "born"
        )
        stored = self.tables[table_name].withColumn("born", F.lit(MIN_ENTRY_ID))
        return stored.unionByName(new_rows.select(*stored.columns))


def alive(state_column: str) -> Column:
    """Return whether the row in the `state_column` struct existed at the entry; never null."""
    return F.col(state_column)["alive"].eqNullSafe(True)


def until(state_column: str) -> Column:
    """Return the entry that deletes the row in the `state_column` struct, or `MAX_ENTRY_ID`."""
    return F.coalesce(F.col(state_column)["until"], F.lit(MAX_ENTRY_ID))


def build_lifetime_id(key: str, end_entry: Column) -> Column:
    """Identify one lifetime of a row that may be deleted and reinserted, by key and end entry."""
    return F.when(F.col(key).isNotNull(), F.struct(key, end_entry)).cast(
        LIFETIME_ID_TYPE
    )


def require_parents(df: DataFrame, foreign_keys: Sequence[Field]) -> DataFrame:
    """Reject rows with a missing parent, using the state struct named after each parent table."""
    reason = listing(
        (f"{key.name}: not in {key.parent}", ~alive(key.parent)) for key in foreign_keys
    )
    return outcomes.reject(df, "missing_parent", reason)


@dataclass(frozen=True)
class LifespanTable:
    """A table with generated keys, so each of its `rows` has one lifespan: `born` to `until`."""

    table: Table
    rows: DataFrame

    def at(self, entries: DataFrame, join_key: str, *value_columns: str) -> DataFrame:
        """Add the referenced row's state as of each entry, as a struct named after the table."""
        table_name = self.table.name
        entry_id = F.col("entry_id")
        spans = self.rows.select(
            self.table.id, F.struct("born", "until", *value_columns)
        )
        joined = lookup_join(entries, spans.toDF(join_key, table_name), join_key)
        state = F.col(table_name)
        exists = (state["born"] < entry_id) & (entry_id <= state["until"])
        return materialize_if_large(
            joined.withColumn(table_name, state.withField("alive", exists))
        )

    def assess_deletes(self, requests: DataFrame) -> DataFrame:
        """Reject delete requests that fall outside the lifespan of their target row."""
        table_name = self.table.name
        return outcomes.refuse_absent(
            self.at(requests, self.table.id), ~alive(table_name)
        ).drop(table_name)

    def ended_by(self, deletes: DataFrame) -> LifespanTable:
        """Return a copy with each row's `until` capped at its successful delete, if any."""
        key = self.table.id
        applied_deletes = deletes.filter(F.col("outcome") == outcomes.DELETED).select(
            key, "entry_id"
        )
        rows = lookup_join(self.rows, applied_deletes, key).withColumn(
            "until", F.least("until", "entry_id")
        )
        return LifespanTable(self.table, rows.drop("entry_id"))

    def ends(self) -> DataFrame:
        """Return the key and `until` of each deleted row."""
        return self.rows.filter(F.col("until") < MAX_ENTRY_ID).select(
            self.table.id, "until"
        )

    def survivors(self) -> DataFrame:
        return self.rows.filter(F.col("until") == MAX_ENTRY_ID).select(
            *self.table.columns
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table with user-supplied keys, so a row can be deleted and reinserted repeatedly.

    `events` holds every log entry for the table with its outcome. Each accepted event is also a
    row version: whether the row is `alive` afterwards, its values, and its next delete (`until`).
    """

    table: Table
    stored: DataFrame
    events: DataFrame

    @classmethod
    def replay(
        cls, table: Table, stored: DataFrame, entries_by_verb: Mapping[str, DataFrame]
    ) -> VersionedTable:
        """Run existence checks on the prevalidated entries and apply the accepted ones."""
        events = _validate_existence(
            table, _build_events(table, stored, entries_by_verb)
        )
        return cls(table, stored, materialize(_build_versions(table, events)))

    def decisions(self) -> DataFrame:
        return self.events.filter(F.col("entry_id") > MIN_ENTRY_ID)

    def versions(self) -> DataFrame:
        """Return every version of every row, including rows that no entry references.

        A stored row that is later deleted appears twice; the version with `until` sorts last and
        takes precedence.
        """
        stored = self.stored.withColumns(
            {"entry_id": F.lit(MIN_ENTRY_ID), "alive": F.lit(True)}
        )
        is_change = (F.col("entry_id") > MIN_ENTRY_ID) | F.col("until").isNotNull()
        return union_all(
            [self.events.filter(~outcomes.is_rejected() & is_change), stored]
        )

    def at(self, entries: DataFrame, join_key: str, *value_columns: str) -> DataFrame:
        """Add the referenced row's state as of each entry, as a struct named after the table."""
        key = F.col(self.table.id).alias(join_key)
        versions = self.versions().select(
            key, "entry_id", "alive", "until", *value_columns
        )
        return materialize(as_of_join(entries, versions, [join_key], self.table.name))

    def ends(self) -> DataFrame:
        """Return the key and `until` of each row's first delete, which cascades to stored rows."""
        initial = self.events.filter(F.col("entry_id") == MIN_ENTRY_ID)
        return initial.select(self.table.id, "until").dropna()

    def survivors(self, *extra_columns: str) -> DataFrame:
        key = self.table.id
        latest_version = F.max(
            F.struct("entry_id", "alive", *self.table.columns[1:], *extra_columns)
        ).alias("last")
        changed = (
            self.events.filter(~outcomes.is_rejected()).groupBy(key).agg(latest_version)
        )
        unchanged = self.stored.join(changed.select(key), key, "left_anti")
        changed = (
            changed.filter("last.alive").select(key, "last.*").drop("entry_id", "alive")
        )
        return union_all([unchanged, changed])


def _is_create_event() -> Column:
    return F.col("verb").isin("stored", "insert")


def _build_events(
    table: Table, stored: DataFrame, entries_by_verb: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the entries with an initial `stored` or `absent` event for each referenced key."""
    changes = union_all(
        df.withColumn("verb", F.lit(verb)) for verb, df in entries_by_verb.items()
    )
    changes = materialize_if_large(changes)
    referenced_keys = changes.select(table.id).dropna().distinct()
    initial = lookup_join(
        referenced_keys, stored.withColumn("verb", F.lit("stored")), table.id
    ).withColumns(
        {"entry_id": F.lit(MIN_ENTRY_ID), "verb": F.coalesce("verb", F.lit("absent"))}
    )
    update_flags = {
        f"sets_{value_field.name}": (
            _is_create_event()
            if value_field.parent
            else _is_create_event() | screening.sets(value_field)
        )
        for value_field in table.fields[1:]
    }
    return materialize_if_large(union_all([changes, initial]).withColumns(update_flags))


def _validate_existence(table: Table, events: DataFrame) -> DataFrame:
    """Reject inserts of existing rows, and updates and deletes of missing rows.

    A row always exists after an otherwise valid insert and never after a delete, whether or not
    they succeed. Its existence at an entry therefore depends only on the last such entry before it.
    """
    verb = F.col("verb")
    determines_existence = outcomes.is_undecided() & (verb != "update")
    existence = F.when(
        determines_existence, F.struct("entry_id", _is_create_event().alias("alive"))
    )
    events = with_running_aggregates(
        events, table.key, ["entry_id"], before=running_max(existence, own_row=False)
    )
    events = outcomes.refuse_taken(events, (verb == "insert") & alive("before"))
    events = outcomes.refuse_absent(
        events, verb.isin("update", "delete") & ~alive("before")
    )
    return materialize_if_large(events.drop("before"))


def _build_versions(table: Table, events: DataFrame) -> DataFrame:
    """Forward-fill accepted values and backward-fill the entry id of the next delete."""
    value_fields = table.fields[1:]
    is_applied = outcomes.is_undecided()
    is_delete = F.col("verb") == "delete"
    latest_values = {
        f"new_{f.name}": running_max(
            F.when(is_applied, screening.build_update_struct(f))
        )
        for f in value_fields
    }
    events = with_running_aggregates(events, table.key, ["entry_id"], **latest_values)
    events = materialize_if_large(
        events.withColumns({f.name: F.col(f"new_{f.name}.value") for f in value_fields})
    )

    next_delete = lowest(
        F.when(is_applied & is_delete, F.col("entry_id")), own_row=False
    )
    events = with_running_aggregates(
        events, table.key, [F.bitwise_not("entry_id")], until=next_delete
    )
    success_outcome = F.when(is_delete, outcomes.DELETED).otherwise(outcomes.ACCEPTED)
    return events.withColumns(
        {
            "alive": ~F.col("verb").isin("absent", "delete"),
            "outcome": F.ifnull("outcome", success_outcome),
        }
    )


def get_referenced_keys(key: str, entry_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct values of `key` across all of `entry_dfs`."""
    return materialize_if_large(
        union_all(df.select(key) for df in entry_dfs).distinct()
    )


def with_parent_delete_entry(
    df: DataFrame,
    parent: LifespanTable | VersionedTable,
    foreign_key: str,
    output_column: str,
) -> DataFrame:
    """Add the entry that deletes each stored row's parent, or `MAX_ENTRY_ID`, as `output_column`."""
    joined = lookup_join(
        df,
        materialize_if_large(parent.ends()).toDF(foreign_key, output_column),
        foreign_key,
    )
    return joined.withColumn(
        output_column, F.coalesce(output_column, F.lit(MAX_ENTRY_ID))
    )

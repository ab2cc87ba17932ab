"""Shared workflow for desk jobs: read new entries, assign outcomes and publish the changes.

Each step maintains two tables alongside the record tables: `<step>_decisions`, with one row per
processed entry, and `<step>_quarantine`, with the raw rejected entries and the rejection reason.
Both are published together with the changed records, and entries that already have a decision are
skipped. Jobs are therefore idempotent: they can be rerun after an interruption, or incrementally
as the log grows, without applying any entry twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession

from innkeep.operators.joins import filter_unseen_entries
from innkeep.operators.outcomes import is_rejected
from innkeep.operators.skew import materialize_if_large
from innkeep.session import map_concurrently
from innkeep.sources.log import nullify_generated_ids, entries, is_entry
from innkeep.sources.scratch import scratch_scope
from innkeep.sources.tables import Change, Source, Store, Target, open_store

# Script entry ids are independent of log entry ids, so script step names use this prefix.
SCRIPT_PREFIX = "script_"


@dataclass(frozen=True, eq=False)
class Step:
    """A processing step for the entry types in `kinds`, each a (verb, entity) pair.

    `decide` receives the tables and the entries projected to `columns`. It returns one decision per
    entry, with `entry_id`, `outcome` and `reason`, and the resulting change set.
    """

    name: str
    kinds: Sequence[tuple[str, str | None]]
    columns: Sequence[str]
    decide: Callable[[Store, DataFrame], tuple[DataFrame, Change]]

    @property
    def decisions(self) -> str:
        return f"{self.name}_decisions"

    @property
    def reads_script(self) -> bool:
        return self.name.startswith(SCRIPT_PREFIX)

    def own_entries(self, log: DataFrame) -> DataFrame:
        """Filter `log` to the entry types this step handles."""
        return log.filter(self._is_own())

    def prepare(self, store: Store, log: DataFrame) -> Change:
        """Build the change set for this step's unprocessed `log` entries, without publishing it."""
        step_entries = entries(log, self._is_own(), self.columns)
        new_entries = materialize_if_large(
            get_unprocessed_entries(store, step_entries, self.reads_script)
        )
        if self.decisions in store.published and new_entries.isEmpty():
            return Change()
        decisions, change = self.decide(store, new_entries)
        return change | build_decision_change(self.name, new_entries, decisions)

    def _is_own(self) -> Column:
        return reduce(or_, (is_entry(*kind) for kind in self.kinds))


def build_decision_change(
    name: str, processed_entries: DataFrame, decisions: DataFrame
) -> Change:
    """Build the appends to a job's decisions and quarantine tables for `processed_entries`."""
    rejections = decisions.filter(is_rejected()).select("entry_id", "outcome", "reason")
    quarantined = rejections.join(processed_entries, "entry_id")
    return Change(
        append={f"{name}_decisions": decisions, f"{name}_quarantine": quarantined}
    )


def get_unprocessed_entries(
    store: Store, candidates: DataFrame, from_script: bool = False
) -> DataFrame:
    """Return the log or script entries for which no job has published a decision in `store`."""
    table_names = (
        name
        for name in store.published
        if name.startswith(SCRIPT_PREFIX) == from_script
    )
    return filter_unseen_entries(
        candidates, [store[name] for name in table_names if name.endswith("_decisions")]
    )


def apply_steps(store: Store, log: DataFrame, *steps: Step) -> None:
    """Run independent steps concurrently and publish their changes as a single change set."""
    with scratch_scope(store.spark):
        changes = map_concurrently(
            store.spark, lambda step: step.prepare(store, log), steps
        )
        combined_change = reduce(or_, changes.values())
        if combined_change.tables:
            store.publish(combined_change)


def run_steps(
    spark: SparkSession, source: Source, target: Target, *steps: Step
) -> Store:
    """Apply steps to the source's log or script and return the updated table store."""
    store = open_store(spark, source, target)
    (reads_script,) = {step.reads_script for step in steps}
    log = (
        nullify_generated_ids(store["desk_script"])
        if reads_script
        else store["desk_log"]
    )
    apply_steps(store, log, *steps)
    return store

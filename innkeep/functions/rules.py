"""Validation rules for the record tables, as predicates that are true on a violation.

A null or empty value can only violate the "required" rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from innkeep.functions.text import empty_as_null
from innkeep.schema import TEXT, Field


def normalize_field(field: Field) -> Column:
    """Return the field's column for validation, with empty strings converted to null."""
    return empty_as_null(F.col(field.name)) if field.type == TEXT else F.col(field.name)


def excess(field: Field) -> Column:
    """Return how far a value is out of bounds; 0 or negative if it is within bounds."""
    low, high = field.bounds.low, field.bounds.high
    if isinstance(low, str):
        return F.datediff(low, field.name).cast("bigint")
    value = F.col(field.name).cast("bigint")
    return low - value if high is None else F.greatest(low - value, value - high)


def build_violation_predicates(field: Field) -> dict[str, Column]:
    """Return a violation predicate for each of the field's rules, keyed by rule type."""
    value = normalize_field(field)
    predicates = {}
    if field.required:
        predicates["required"] = value.isNull()
    if field.max_length:
        predicates["length"] = F.length(field.name) > field.max_length
    if field.allowed:
        predicates["domain"] = ~value.isin(*field.allowed)
    if field.pattern:
        predicates["format"] = ~value.cast("string").rlike(field.pattern)
    if field.bounds:
        predicates["range"] = excess(field) > 0
    return predicates


def listing(labelled_conditions: Iterable[tuple[str | Column, Column]]) -> Column:
    """Concatenate the labels whose condition is true, comma-separated; null if there are none."""
    labels = [F.when(condition, label) for label, condition in labelled_conditions]
    return F.nullif(F.concat_ws(", ", *labels), F.lit(""))


def describe_violations(
    fields: Iterable[Field], applies: Callable[[Field], Column] | None = None
) -> Column:
    """List a row's rule violations, e.g. "age: range, gender: domain"; null for a valid row.

    `applies` restricts validation to a subset of each row's columns, as needed for updates.
    """
    return listing(
        (
            f"{field.name}: {rule_type}",
            applies(field) & is_violated if applies else is_violated,
        )
        for field in fields
        for rule_type, is_violated in build_violation_predicates(field).items()
    )


def status_mismatch(
    status_col: str = "status", required_col: str = "required_status"
) -> Column:
    """True where a customer is not eligible to order a service. Never returns null.

    Statuses are not hierarchical, so a VIP cannot order a Basic service. A customer without a
    status can order anything, and a service with no required status is available to everyone.
    """
    is_mismatch = empty_as_null(F.col(status_col)) != empty_as_null(F.col(required_col))
    return F.coalesce(is_mismatch, F.lit(False))

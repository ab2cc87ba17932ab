"""Mix a corpus to target weights by allocating a token budget down a hierarchy of its subsets.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings, and only their combined shortfall propagates to the level above. Each leaf then
samples its documents epoch by epoch, in a seeded order per epoch, until its budget is exhausted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.rows import column, deduplicate_by_id
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import with_running_aggregates, total
from innkeep.operators.skew import materialize_if_large
from innkeep.sources.scratch import materialize

WILDCARD = "*"
PLAN_COLUMNS = ("leaf", "epoch", "draw", "n_tokens", "n_taken")
# Fixed-point scale: the smallest nonzero weight maps to this integer.
_WEIGHT_SCALE = 10**12


@dataclass(frozen=True)
class MixRecipe:
    """Target composition of a data mix.

    `levels` are the columns that define the hierarchy, from the root down. `weights` maps a node's
    path to its weight relative to its siblings. `*` in a path matches any value, the first match
    wins, unlisted nodes default to 1, and weight 0 excludes a node. The budget is `tokens` if set,
    otherwise the fraction `share` of the corpus. No document is used more than `max_epochs` times.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                "Each weight needs a path into the levels, of which there must be one"
            )
        amounts = [
            *self.weights.values(),
            self.tokens or 0,
            self.share,
            self.max_epochs - 1,
        ]
        if not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError(
                "Weights and budget must not be negative, nor max_epochs below 1"
            )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. This is the default token count."""
    return F.regexp_count(text.cast("string"), F.lit(r"\S+"))


def plan_mix(
    docs: DataFrame,
    recipe: MixRecipe,
    tokens: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per use of a document: id, `leaf`, `epoch`, `draw`, `n_tokens` and `n_taken`.

    Each leaf is sampled in ascending order of `epoch`, `draw` (a seeded hash) and id. `n_taken` is
    less than `n_tokens` only for the document that exhausts a leaf's budget, so it sums to exactly
    the budget, or to the corpus capacity if that is smaller. `tokens` gives a document's token
    count and defaults to the word count of its full `text`.

    A null in a level column forms its own branch. Documents with no tokens or a null id are never
    sampled, rows are deduplicated by id, and other columns are ignored. Empty input gives empty
    output.
    """
    token_counts = _count_document_tokens(docs, recipe, tokens, id_column)
    with_budgets = lookup_join(
        token_counts,
        materialize(_compute_budgets(token_counts, recipe)),
        "leaf",
        "inner",
    )
    with_budgets = with_budgets.withColumns(
        {"full_epochs": F.expr("budget DIV supply"), "rest": F.expr("budget % supply")}
    )

    def shuffle_key(epoch_column: str) -> Column:
        return F.xxhash64(F.lit(recipe.seed), F.col(epoch_column).cast("bigint"), "id")

    order = [shuffle_key("full_epochs"), "id"]
    cumulative = with_running_aggregates(
        materialize(with_budgets), ["leaf"], order, filled=total(F.col("n_tokens"))
    )
    doc_epochs = cumulative.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "full_epochs"))
    )
    remaining_budget = F.when(
        F.expr("epoch = full_epochs"), F.expr("rest - filled + n_tokens")
    )
    return doc_epochs.select(
        F.col("id").alias(id_column),
        "leaf",
        F.col("epoch").cast("int"),
        shuffle_key("epoch").alias("draw"),
        "n_tokens",
        F.least("n_tokens", remaining_budget).alias("n_taken"),
    ).filter("n_taken > 0")


def mix_documents(
    docs: DataFrame,
    recipe: MixRecipe,
    tokens: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Join the documents to `plan_mix`, one row per use. Plan columns overwrite same-named ones."""
    docs = deduplicate_by_id(docs, id_column)
    plan = plan_mix(docs, recipe, tokens, id_column)
    payload = docs.drop(*PLAN_COLUMNS)
    return payload.join(plan, id_column).select(
        *map(column, payload.columns), *PLAN_COLUMNS
    )


def compute_leaf_budgets(
    docs: DataFrame,
    recipe: MixRecipe,
    tokens: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the available tokens (`supply`) and allocated `budget` of each `leaf`."""
    return _compute_budgets(
        _count_document_tokens(docs, recipe, tokens, id_column), recipe
    )


def _count_document_tokens(
    docs: DataFrame, recipe: MixRecipe, tokens: Column | None, id_column: str
) -> DataFrame:
    tokens = word_count(F.col("text")) if tokens is None else tokens
    token_counts = docs.select(
        column(id_column).cast("bigint").alias("id"),
        F.array(*(column(level).cast("string") for level in recipe.levels)).alias(
            "leaf"
        ),
        tokens.cast("bigint").alias("n_tokens"),
    )
    return deduplicate_by_id(materialize(token_counts), "id").filter("n_tokens > 0")


def _compute_budgets(token_counts: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Aggregate capacities bottom-up from the leaves and allocate the budget top-down."""
    depths = range(1, len(recipe.levels) + 1)
    leaves = materialize(
        token_counts.groupBy("leaf").agg(F.sum("n_tokens").alias("supply"))
    )
    is_included = reduce(
        and_, (_integer_weight(recipe, F.col("leaf"), depth) > 0 for depth in depths)
    )
    totals = leaves.agg(F.sum("supply"), F.sum(F.when(is_included, F.col("supply"))))
    corpus_tokens, usable_tokens = (supply or 0 for supply in totals.first())
    budget = (
        round(recipe.share * corpus_tokens) if recipe.tokens is None else recipe.tokens
    )

    parents = None
    for depth in depths:
        nodes = (
            leaves.filter(is_included)
            .groupBy(F.slice("leaf", 1, depth).alias("node"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns(
                {
                    "parent": F.slice("node", 1, depth - 1),
                    "capacity": F.col("supply") * recipe.max_epochs,
                    "weight": _integer_weight(recipe, F.col("node"), depth),
                    "tie": F.xxhash64("node"),
                }
            )
        )
        if parents is None:
            nodes = nodes.withColumn(
                "spare", F.lit(max(usable_tokens * recipe.max_epochs - budget, 0))
            )
        else:
            spare_capacity = parents.selectExpr(
                "node AS parent", "capacity - budget AS spare"
            )
            nodes = lookup_join(nodes, spare_capacity, "parent")
        parents = _allocate_budget(materialize_if_large(nodes))
    return parents.selectExpr("node AS leaf", "supply", "budget")


def _integer_weight(recipe: MixRecipe, path: Column, depth: int) -> Column:
    """Return a node's weight as an integer, so that sums do not depend on aggregation order."""
    min_weight = min([1, *filter(None, recipe.weights.values())])

    def to_fixed_point(weight: float) -> Column:
        return F.lit(Decimal(round(weight / min_weight * _WEIGHT_SCALE))).cast(
            "decimal(38,0)"
        )

    cases = []
    for pattern, weight in recipe.weights.items():
        if len(pattern) == depth:
            matches = F.lit(True)
            for level, value in enumerate(pattern):
                if value != WILDCARD:
                    matches &= path[level].eqNullSafe(value)
            cases.append(F.when(matches, to_fixed_point(weight)))
    return F.coalesce(*cases, to_fixed_point(1))


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Allocate each node's `budget` by water-filling, leaving its parent's `spare` capacity unused.

    Siblings are ranked by descending capacity per unit of weight, across multiple tasks if there
    are many. A node is unsaturated if it can supply its weighted share of the budget that remains
    once all lower-ranked siblings are at capacity. Unsaturated nodes split that remainder, with
    cumulative rounding to preserve the total. Saturated nodes are allocated their full capacity.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    running_weight = F.col("claimed")
    order = [*_float_sort_keys(weight.cast("double") / capacity), "tie"]
    ranked = with_running_aggregates(
        nodes, ["parent"], order, claimed=total(weight), held=total(capacity)
    )
    ranked = materialize(ranked.withColumn("left", F.col("held") - F.col("spare")))
    unsaturated = ranked.filter(
        "capacity * double(claimed) > left * double(weight)"
    ).groupBy("parent")
    remainders = unsaturated.agg(
        F.max("left").alias("rest"), F.max("claimed").alias("all_claimed")
    )

    def cumulative_budget(weight_sum: Column) -> Column:
        return F.round(
            F.col("rest") * (weight_sum.cast("double") / F.col("all_claimed"))
        ).cast("bigint")

    share = F.when(
        running_weight <= F.col("all_claimed"),
        cumulative_budget(running_weight) - cumulative_budget(running_weight - weight),
    )
    return lookup_join(ranked, remainders, "parent").withColumn(
        "budget", F.least(capacity, share)
    )


def _float_sort_keys(value: Column) -> list[Column]:
    """Split a positive float into integer-valued exponent and mantissa keys that sort like it."""
    exponent = F.floor(F.log2(value))
    return [exponent, value * F.pow(2.0, 53 - exponent)]

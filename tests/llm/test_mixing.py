"""Test token budget allocation and document sampling against pure-Python references."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from innkeep.llm.mixing import (
    PLAN_COLUMNS,
    MixRecipe,
    compute_leaf_budgets,
    mix_documents,
    plan_mix,
)
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

TOKEN_COUNT_COLUMN = "n_chars"
WEIGHTS = {
    ("d0",): 3,
    ("d1", "en"): 0.5,
    ("*", "en"): 2,
    ("*", None): 4,
    ("d2", "*", "s2"): 0,
}


def make_skewed_rows(seed):
    """Yield skewed rows: about a third of the documents in one leaf, and some very small leaves."""
    rng = random.Random(seed)
    for doc_id in range(900):
        lang = rng.choice(["en"] * 6 + ["de"] * 3 + [None])
        source = rng.choice([0, 0, 0, 1, 1, 2, rng.randrange(9)])
        yield doc_id, None, lang, f"s{source}", rng.randrange(60)


def with_domain(docs):
    return docs.selectExpr("*", "'d' || int(substr(source, 2)) % 3 AS domain")


def weight(path):
    for pattern, value in WEIGHTS.items():
        if len(pattern) == len(path) and all(
            a in ("*", b) for a, b in zip(pattern, path)
        ):
            return value
    return 1


def reference_budgets(capacities, budget, node=()):
    if node in capacities:
        return {node: budget}
    child_capacities = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(node)] == node:
            child_capacities[leaf[: len(node) + 1]] += capacity
    capped, shares = {}, {}
    while uncapped := child_capacities.keys() - capped.keys():
        budget_per_weight = (budget - sum(capped.values())) / sum(map(weight, uncapped))
        shares = {child: budget_per_weight * weight(child) for child in uncapped}
        newly_capped = {
            child: child_capacities[child]
            for child in uncapped
            if child_capacities[child] < shares[child]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    subtree_budgets = (
        reference_budgets(capacities, share, child)
        for child, share in (shares | capped).items()
    )
    return {
        leaf: share for budgets in subtree_budgets for leaf, share in budgets.items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    capacities = {
        ("a", "x"): 10,
        ("a", "y"): 1000,
        ("b", "x"): 20,
        ("b", "y"): 30,
        ("c", "x"): 1000,
    }
    docs = make_df(
        spark,
        [(n, None, *leaf, size) for n, (leaf, size) in enumerate(capacities.items())],
    )
    budgets_df = compute_leaf_budgets(
        docs, MixRecipe(["lang", "source"], tokens=300), F.col(TOKEN_COUNT_COLUMN)
    )
    assert [row.budget for row in budgets_df.orderBy("leaf").collect()] == [
        10,
        115,
        20,
        30,
        125,
    ]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("tokens, epochs", [(9_000, 1), (45_001, 3), (10**9, 2)])
def test_plan_selects_prefix_of_shuffled_epochs_per_leaf(spark, tokens, epochs):
    rows = list(make_skewed_rows(seed=epochs))
    docs = with_domain(make_df(spark, rows))
    recipe = MixRecipe(weights=WEIGHTS, tokens=tokens, max_epochs=epochs, seed=7)
    doc_epochs_df = docs.selectExpr(
        "*", f"explode(sequence(0L, {epochs - 1})) AS epoch"
    )
    candidates_by_leaf = defaultdict(list)
    for row in doc_epochs_df.selectExpr(
        "*", "xxhash64(7, epoch, doc_id) AS draw"
    ).collect():
        if row[TOKEN_COUNT_COLUMN] and weight(
            leaf := (row.domain, row.lang, row.source)
        ):
            candidates_by_leaf[leaf].append(
                (row.epoch, row.draw, row.doc_id, row[TOKEN_COUNT_COLUMN])
            )
    capacities = {
        leaf: sum(candidate[-1] for candidate in candidates)
        for leaf, candidates in candidates_by_leaf.items()
    }

    plan = plan_mix(docs, recipe, F.col(TOKEN_COUNT_COLUMN)).collect()
    tokens_by_leaf = Counter()
    for row in plan:
        tokens_by_leaf[tuple(row.leaf)] += row.n_taken
    assert tokens_by_leaf.total() == min(tokens, sum(capacities.values()))
    assert dict(tokens_by_leaf) == pytest.approx(
        reference_budgets(capacities, tokens), abs=3
    )

    expected = []
    for leaf, remaining in tokens_by_leaf.items():
        for epoch, sort_key, doc_id, size in sorted(candidates_by_leaf[leaf]):
            if remaining > 0:
                expected.append(
                    (doc_id, list(leaf), epoch, sort_key, size, min(size, remaining))
                )
            remaining -= size
    assert_same_rows(map(tuple, plan), expected)


@pytest.mark.usefixtures("at_scale")
def test_budgets_for_high_cardinality_sources_are_independent_of_partitioning(spark):
    rng = random.Random(5)
    sizes = [rng.choice([7, 40, rng.randint(1, 500)]) for _ in range(4000)]
    rows = [
        (n, None, "en" if n % 9 else "de", f"s{n}", size)
        for n, size in enumerate(sizes)
    ]
    recipe = MixRecipe(weights=WEIGHTS, tokens=120_001)
    results = []
    for partitions in (1, 7):
        docs = with_domain(make_df(spark, rows, partitions=partitions))
        budgets_df = compute_leaf_budgets(docs, recipe, F.col(TOKEN_COUNT_COLUMN))
        results.append({tuple(row.leaf): row.budget for row in budgets_df.collect()})
    leaf_sizes = {
        (f"d{n % 3}", lang, source): size for n, _, lang, source, size in rows
    }
    capacities = {leaf: size for leaf, size in leaf_sizes.items() if weight(leaf)}
    assert results[0] == results[1] and sum(results[0].values()) == recipe.tokens
    assert results[0] == pytest.approx(
        reference_budgets(capacities, recipe.tokens), abs=1.1
    )


@pytest.mark.parametrize(
    "recipe", [MixRecipe(["lang"], tokens=0), MixRecipe(["lang"], {("*",): 0})]
)
def test_zero_budget_or_zero_weight_returns_empty_plan(spark, recipe):
    assert plan_mix(
        make_df(spark, [(1, "a b", "en"), (2, "c", "de")]), recipe
    ).isEmpty()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, "a b\tc")] * 2 + [
        (2, "w " * 100_000, "en"),
        (3, None),
        (4, " "),
        (None, "d"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "id", "Epoch", "budget", "a.b"
    )
    mixed_df = mix_documents(docs, MixRecipe(["lang"], share=5, max_epochs=2))
    assert mixed_df.columns[5:] == ["id", "budget", "a.b", *PLAN_COLUMNS]
    expected = [(1, 0, 3), (1, 1, 3), (2, 0, 100_000), (2, 1, 100_000)]
    assert_same_rows(collect_rows(mixed_df, "doc_id", "epoch", "n_taken"), expected)


@pytest.mark.parametrize(
    "change",
    [{"levels": []}, {"weights": {("a",): -1}}, {"max_epochs": 0}, {"tokens": -1}],
)
def test_rejects_invalid_recipes(change):
    with pytest.raises(ValueError):
        replace(MixRecipe(), **change)

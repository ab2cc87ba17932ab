"""Test cover tree invariants, and top-k search against brute-force inner products."""

import math
from itertools import combinations
from operator import mul

import numpy as np
import pytest

from innkeep.llm.cover_tree import CoverTree, DualTreeSearch
from innkeep.llm.search import top_k
from tests.llm.corpus import EMBEDDINGS, make_df, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows


def clustered(rng, count, dimensions):
    centres = rng.normal(0, 300, (20, dimensions))
    return rng.normal(centres[rng.integers(20, size=count)], 25).astype(np.int64)


POINT_GENERATORS = {
    "clustered": lambda rng: clustered(rng, 1500, 12),
    "many_dimensions": lambda rng: rng.integers(-60, 60, (700, 64)),
    "full_of_ties": lambda rng: rng.integers(-1, 2, (900, 3)),
    "beyond_doubles": lambda rng: 2**30 + rng.integers(-3, 3, (400, 4)),
}


@pytest.mark.parametrize("kind", POINT_GENERATORS)
def test_cover_tree_satisfies_nesting_covering_and_separation(kind):
    points = POINT_GENERATORS[kind](np.random.default_rng(0))
    tree = CoverTree(points, leaf_size=4)
    assert sorted(tree.order) == list(range(len(points)))
    for node in np.arange(len(tree.radii))[:, None]:
        children, centre = tree.children(node), tree.centres[node[0]]
        distances = np.linalg.norm(points[tree.members(node)] - points[centre], axis=1)
        assert distances.max() == pytest.approx(tree.radii[node[0]])
        if len(children):
            assert tree.centres[children[0]] == centre
            assert list(tree.members(children)) == list(tree.members(node))
            sibling_distances = (
                math.dist(*pair)
                for pair in combinations(points[tree.centres[children]], 2)
            )
            assert min(sibling_distances) > tree.radii[children].max()


@pytest.mark.parametrize("kind", POINT_GENERATORS)
def test_dual_tree_search_matches_brute_force(kind):
    points = POINT_GENERATORS[kind](np.random.default_rng(1))
    query_indices = np.arange(0, len(points), 5)
    search = DualTreeSearch(
        CoverTree(points[query_indices], 4), CoverTree(points, 4), query_indices, k=6
    )
    search.run()
    for query_index, scores, matches in zip(
        query_indices, search.scores, search.matches
    ):
        ranked = sorted(
            (-score, n)
            for n, score in enumerate(points @ points[query_index])
            if n != query_index
        )
        assert list(zip(-scores, matches)) == ranked[:6]


def test_prunes_most_pairs_on_clustered_data():
    queries, data = np.split(clustered(np.random.default_rng(2), 9000, 8), [1000])
    search = DualTreeSearch(CoverTree(queries), CoverTree(data), np.full(1000, -1), k=5)
    search.run()
    assert search.pairs_scored < 0.2 * len(queries) * len(data)


@pytest.mark.parametrize("block_rows, k", [(9, 5), (1000, 500)])
def test_blocked_top_k_returns_exact_ranking(spark, block_rows, k):
    vectors = dict(
        enumerate(np.random.default_rng(3).normal(0, 0.01, (90, 4)).tolist())
    )
    vectors |= dict.fromkeys(range(100, 145), vectors[0]) | {
        150: [],
        151: [0.5],
        152: [0.0] * 4,
    }
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [1e300]]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [9.0]),
        *zip(range(201, 300, 3), invalid_vectors),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS), "id", "score", "rank", "vector"
    )
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in vectors.items()
    }
    expected = []
    for query_id in (n for n in quantized if n % 3 == 0):
        scores = {
            n: sum(map(mul, quantized[query_id], quantized[n]))
            for n in quantized
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    matches_df = top_k(
        embeddings_df.filter("vec_id % 3 = 0"), embeddings_df, k, block_rows=block_rows
    )
    assert_same_rows(collect_rows(matches_df), expected)


def test_allows_self_matches_when_exclude_own_is_false(spark):
    embeddings_df = make_df(spark, [(1, [1.0]), (2, [0.5])], EMBEDDINGS)
    matches_df = top_k(embeddings_df, embeddings_df, k=1, scale=2, exclude_own=False)
    assert_same_rows(collect_rows(matches_df), [(1, 1, 1, 4), (2, 1, 1, 2)])

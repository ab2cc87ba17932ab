"""Tests for cosine estimator accuracy and for deduplication against a brute-force baseline."""

import math

import numpy as np
import pytest

from innkeep.llm.binary_codes import Quantizer
from innkeep.llm.vector_dedup import find_embedding_groups
from tests.llm.corpus import (
    EMBEDDINGS,
    make_df,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("dimensions, cosine", [(3, 0.9), (64, 0.9), (64, 0.2)])
def test_estimates_are_unbiased_and_match_predicted_stddev(dimensions, cosine):
    rng = np.random.default_rng(0)
    left = np.eye(1, dimensions)
    pair = (left, random_vectors_at_cosine(rng, left, cosine))
    z_scores = []
    for _ in range(250):
        quantizers = [Quantizer(dimensions, rng) for _ in pair]
        codes = [
            quantizer.encode(vector) for quantizer, vector in zip(quantizers, pair)
        ]
        estimate = np.vdot(
            *(quantizer.decode(*code) for quantizer, code in zip(quantizers, codes))
        )
        predicted_stddev = quantizers[0].deviation(
            *(factors for _, factors in codes), cosine
        )
        z_scores.append((estimate - cosine) / predicted_stddev)
    assert np.mean(z_scores) == pytest.approx(0, abs=0.2)
    assert np.std(z_scores) == pytest.approx(1, abs=0.15)


@pytest.mark.usefixtures("at_scale")
def test_matches_brute_force_with_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((500, 32)))
    cluster = random_vectors_at_cosine(
        rng, originals[[0] * 200], rng.uniform(0.93, 1, (200, 1))
    )
    neighbors = random_vectors_at_cosine(
        rng, originals[100:200], rng.uniform(0.85, 0.99, (100, 1))
    )
    vectors = np.vstack(
        [originals, cluster, neighbors * 7, originals[[1] * 150], neighbors[:20]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    edges = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    )
    groups = find_connected_components(ids, [(ids[a], ids[b]) for a, b in edges])
    embeddings_df = make_df(spark, zip(ids, vectors.tolist()), EMBEDDINGS)
    actual_df = find_embedding_groups(embeddings_df, miss_rate=1e-7, block_rows=100)
    assert_same_rows(
        collect_rows(actual_df),
        [(n, *group, n == group[1]) for n, group in groups.items()],
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((3000, 64)))
    neighbors = random_vectors_at_cosine(
        rng, originals, np.repeat([0.900001, 0.899999], 1500)[:, None]
    )
    embeddings_df = make_df(
        spark, enumerate(np.vstack([originals, neighbors]).tolist()), EMBEDDINGS
    )
    duplicates = find_embedding_groups(embeddings_df).filter("NOT kept").collect()
    assert all(row.component_id == row.vec_id - 3000 < 1500 for row in duplicates)
    assert len(duplicates) >= 0.995 * 1500


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    similar = [[1.0], [2.0, 0.0], [1e300, 1e299], [1e-300, 0.0, 0.0]]
    rows = [
        *enumerate([*similar, [-1.0], *invalid, *invalid]),
        (1, similar[1]),
        (None, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS), "id", "vector", "kept", "n_links"
    )
    expected = [(n, 3, 0, n == 0) for n in range(4)] + [
        (n, 0, n, True) for n in range(4, 17)
    ]
    assert_same_rows(collect_rows(find_embedding_groups(embeddings_df)), expected)

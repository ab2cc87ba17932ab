"""Test k-NN quality scores against a brute-force search, and accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from innkeep.llm.quality import VOTE_SHARPNESS, train_quality_model, score_quality
from tests.llm.corpus import (
    LABELS,
    ODD_TEXTS,
    SYLLABLES,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_rows


def make_labelled_examples(seed, count):
    """Yield (doc_id, text, label) rows, with label 1 for clean text and 0 for corrupted text."""
    rng = random.Random(seed)
    for doc_id in range(count):
        words = generate_text(
            rng, rng.randrange(40, 200), rng.choice(list(SYLLABLES))
        ).split()
        corrupted_variants = [
            words[:3] * 30,
            [f"{word}$$" for word in words],
            list(map(str.upper, words)),
        ]
        label = int(rng.random() < 0.6)
        yield doc_id, " ".join(
            words if label else rng.choice(corrupted_variants)
        ), label


def learn(spark, rows, partitions=3, **options):
    docs = make_df(spark, [row[:2] for row in rows], partitions=partitions)
    return train_quality_model(
        docs, make_df(spark, [row[::2] for row in rows], LABELS), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = list(make_labelled_examples(seed=1, count=150))
    return learn(
        spark, [*rows, *rows[:9], (900, None, 1), (901, "a", None), (None, "b", 0)]
    )


def test_classifies_unseen_texts_without_shuffle(spark, model):
    rows = list(make_labelled_examples(seed=2, count=200))
    scored_df = score_quality(make_df(spark, [row[:2] for row in rows]), model)
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert "Exchange" not in get_physical_plan(scored_df)
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in rows]) >= 0.97
    )


def test_knn_vote_matches_brute_force(model):
    assert len(model.labels) == 150
    vectors = model.embed(
        pa.array([text for _, text, _ in make_labelled_examples(seed=3, count=30)])
    )
    for vector, score in zip(vectors, model.vote(vectors, neighbours=60)):
        nearest = sorted(zip(model.vectors @ vector, model.labels))[-60:]
        similarities, labels = np.array(nearest).T
        weights = np.maximum(similarities, 0) ** VOTE_SHARPNESS
        assert score == pytest.approx(np.average(labels, weights=weights))


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    rows = [(None, text) for text in [*ODD_TEXTS, *ODD_TEXTS, "spam ham " * 300_000]]
    scored_df = score_quality(
        with_conflicting_columns(make_df(spark, rows, partitions=17), "score", "_0"),
        model,
    )
    actual = collect_rows(scored_df, "text", "score")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert dict(actual)[None] == dict(actual)[""] == model.labels.mean()


def test_vote_includes_all_tied_neighbours(spark):
    model = learn(spark, [(n, "the same text", int(n < 3)) for n in range(4)])
    scored_df = score_quality(
        make_df(spark, [(9, "the same text")]), model, neighbours=1
    )
    assert scored_df.first().score == pytest.approx(0.75)


def test_training_sample_is_bounded_and_deterministic(spark):
    rows = list(make_labelled_examples(seed=4, count=80))
    first, second = (learn(spark, rows, n, max_examples=25) for n in (1, 6))
    assert len(first.vectors) == 25 and np.array_equal(first.vectors, second.vectors)


def test_score_defaults_to_half_without_labels(spark):
    assert (
        score_quality(make_df(spark, [(1, "a text")]), learn(spark, [])).first().score
        == 0.5
    )

"""Test code lengths against a reference PPM coder, and accuracy on held-out texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from innkeep.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    ODD_TEXTS,
    SYLLABLES,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, collect_rows

NGRAM_ORDER = 3


def make_labelled_docs(seed, count, words):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, words, language), language)
        for n, language in enumerate([*SYLLABLES] * count)
    ]


TRAINING_ROWS = make_labelled_docs(seed=1, count=15, words=60)


def padded(text):
    return b" " * NGRAM_ORDER + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")


def reference_code_length(training_texts, text):
    context_counts = defaultdict(Counter)
    for data in map(padded, training_texts):
        for pos in range(NGRAM_ORDER, len(data)):
            for order in range(NGRAM_ORDER + 1):
                context_counts[data[pos - order : pos]][data[pos]] += 1
    bits, data = 0.0, padded(text)
    for pos in range(NGRAM_ORDER, len(data)):
        excluded = set()
        for order in range(NGRAM_ORDER, -1, -1):
            counts = context_counts[data[pos - order : pos]]
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            if counts:
                bits -= math.log2((counts[data[pos]] or len(counts)) / total)
            if data[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "void"),
        (901, "123", "digits"),
        (902, "no label", None),
    ]
    return train_language_model(
        make_df(spark, TRAINING_ROWS + TRAINING_ROWS[:5] + invalid_rows), NGRAM_ORDER
    )


def test_code_lengths_match_reference_coder(model):
    texts = [text for _, text, _ in make_labelled_docs(2, 2, 20)] + [
        "",
        "?",
        " Q",
        "SKA, tor!! 😀 7 ла",
    ]
    bits, _ = model.code_lengths(pa.array(texts))
    assert list(model.trees) == sorted(SYLLABLES)
    for language, lengths in zip(model.trees, bits.T):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == language]
        assert list(lengths) == pytest.approx(
            [reference_code_length(training_texts, t) for t in texts]
        )


@pytest.mark.parametrize("context", [b"ska", b"zzk", b"zzz", b"   "])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["north"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_classifies_unseen_texts_without_shuffle(spark, model):
    predictions_df = identify_languages(
        make_df(spark, make_labelled_docs(seed=3, count=60, words=6)), model
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    rng = random.Random(4)
    mostly_east = (
        generate_text(rng, 3000, "north") + " " + generate_text(rng, 300_000, "east")
    )
    rows = [(None, text) for text in [*ODD_TEXTS, *ODD_TEXTS[:2], mostly_east]]
    predictions_df = identify_languages(
        with_conflicting_columns(make_df(spark, rows), "Score", "_0", "a.b"), model
    )
    assert predictions_df.columns[5:] == [
        "_0",
        "a.b",
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    actual = collect_rows(predictions_df, "text", "lang_pred", "score")
    assert len(actual) == len(rows) and (mostly_east, "east", 1) in actual
    for text, language, score in actual:
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )


def test_breaks_language_ties_alphabetically(spark):
    docs = make_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert collect_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


@pytest.mark.usefixtures("at_scale")
def test_training_sample_is_bounded_and_deterministic(spark):
    rows = [
        (n, f"{chr(97 + n % 26)}{chr(97 + n // 26)}" * 50, "big") for n in range(300)
    ]
    rows.append((999, "rare", "small"))
    models = [
        train_language_model(make_df(spark, rows, partitions=n), 1, 2000)
        for n in (1, 5)
    ]
    assert [tree.bytes_learned for tree in models[0].trees.values()] == [1000, 4]
    texts = pa.array([text for _, text, _ in rows])
    assert np.array_equal(
        *(trained_model.code_lengths(texts)[0] for trained_model in models)
    )

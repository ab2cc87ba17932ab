"""Document quality scoring with weighted k-nearest neighbours in a latent semantic (LSA) space.

Each document is a count vector over three feature groups: words, word shapes and recurrence gaps.
The labelled documents' vectors are TF-IDF weighted and reduced with truncated SVD. The resulting
embeddings are broadcast, and every document is compared against all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
    hash_texts,
    to_utf8_bytes,
)
from innkeep.llm.rows import add_columns, column, map_slices, to_valid_utf8
from innkeep.sources.scratch import materialize, scratch_scope

# Number of features in each group. Words are hashed into `WORDS` buckets.
WORDS, SHAPES, RECURRENCES = 1024, 256, 32
NUM_FEATURES = WORDS + SHAPES + RECURRENCES
# Number of cosine similarities computed per block.
MAX_PRODUCTS_PER_BLOCK = 1 << 20
# Neighbours are weighted by similarity to this power, so one close match outweighs several far ones.
VOTE_SHARPNESS = 8
# Similarities within this tolerance are tied, so rounding error never decides the neighbours.
_TIE_TOLERANCE = 1e-9

_LETTER = 1
_DIGIT = 2
_PUNCTUATION = 4
_SYMBOL = 8
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[[*ascii_letters.encode(), *range(128, 256)]] = _LETTER
_BYTE_CLASSES[list(digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".,;:'\"()-")] = _PUNCTUATION


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, SVD components, and the training examples' unit embeddings and labels."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(
            _apply_tfidf(_term_counts(texts).astype(np.float64), self.rarity)
            @ self.axes
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted fraction of positive labels among each vector's neighbours."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth_index = max(len(self.labels) - neighbours, 0)
        block_size = max(MAX_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.vectors.T
            cutoff = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
            rows, neighbour_indices = np.nonzero(
                similarities >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
            )
            weights = similarities[rows, neighbour_indices] ** VOTE_SHARPNESS
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 32,
    max_examples: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the latent space on the documents labelled 0 or 1 in `labels`, and embed them.

    At most `max_examples` labelled documents are sampled by id hash, which bounds the data that is
    collected and broadcast. Other label values, null texts, and ids that are null or missing from
    `docs` are ignored. Duplicate ids count once.
    """
    ids = column(id_column).alias("id")
    label = column(label_column).try_cast("double")
    texts = docs.select(to_valid_utf8(text_column).alias("text"), ids)
    valid_labels = labels.select(ids, label.alias("label")).filter("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    with scratch_scope(docs.sparkSession):
        sample = texts.join(F.broadcast(materialize(sampled_labels)), "id").groupBy(
            "label", "draw"
        )
        sample = (
            sample.agg(F.max("text").alias("text"))
            .select("text", "label", "draw")
            .dropna()
        )
        examples = map_slices(
            sample,
            _build_count_vectors,
            "counts array<float>, label double, draw bigint",
        ).toArrow()
    order = np.argsort(np.asarray(examples["draw"]))
    counts = np.asarray(pc.list_flatten(examples["counts"]), np.float32).reshape(
        -1, NUM_FEATURES
    )[order]
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _apply_tfidf(counts, idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = np.ascontiguousarray(
        eigenvectors[:, ::-1][:, : min(dimensions, len(counts))]
    )
    vectors = _l2_normalize((tfidf @ components).astype(np.float64))
    return QualityModel(
        idf,
        components.astype(np.float64),
        vectors,
        np.asarray(examples["label"])[order],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7, text_column: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1: the weighted vote of the text's nearest labelled `neighbours`.

    Examples tied with the last neighbour are included. A text with no similar example, such as a
    null or empty one, gets the mean training label, or 0.5 if there are no examples. Long texts are
    not truncated. Each row is scored independently, regardless of its other columns. An existing
    `score` column is replaced. No shuffle is required.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    score_batch = partial(_score_batch, model, neighbours)
    return add_columns(docs, [to_valid_utf8(text_column)], score_batch, "score double")


def _score_batch(
    model: QualityModel, neighbours: int, texts: pa.Array
) -> list[np.ndarray]:
    block_size = MAX_PRODUCTS_PER_BLOCK // NUM_FEATURES
    blocks = (
        texts[start : start + block_size] for start in range(0, len(texts), block_size)
    )
    return [
        np.concatenate([model.vote(model.embed(block), neighbours) for block in blocks])
    ]


def _build_count_vectors(texts: pa.Array, *others: pa.Array) -> list[pa.Array]:
    counts = _term_counts(texts).ravel()
    return [to_list_array(counts, np.arange(len(texts) + 1) * NUM_FEATURES), *others]


def _term_counts(texts: pa.Array) -> np.ndarray:
    codes, offsets, vocabulary = split_words(texts)
    row_indices = offsets_to_row_indices(offsets)
    lower_words = pc.utf8_lower(vocabulary)
    word_buckets = (hash_texts(lower_words) % WORDS).astype(np.int64)
    feature_groups = [
        (word_buckets[codes], WORDS),
        (_word_shape_features(vocabulary, lower_words)[codes], SHAPES),
        (_word_recurrence_features(codes, row_indices), RECURRENCES),
    ]
    counts = (
        np.bincount(row_indices * n + features, minlength=len(texts) * n)
        for features, n in feature_groups
    )
    return np.hstack(
        [group.reshape(len(texts), -1).astype(np.float32) for group in counts]
    )


def _word_shape_features(words: pa.Array, lower_words: pa.Array) -> np.ndarray:
    """Encode each word's character classes, capitalization and length bucket as a feature index."""
    data, offsets = to_utf8_bytes(words)
    char_classes = np.bitwise_or.reduceat(_BYTE_CLASSES[data], offsets[:-1])
    has_upper = np.asarray(pc.not_equal(words, lower_words))
    all_upper = np.asarray(pc.utf8_is_upper(words))
    length_buckets = np.searchsorted(
        [2, 5, 20], np.asarray(pc.utf8_length(words)), "right"
    )
    return char_classes | has_upper << 4 | all_upper << 5 | length_buckets << 6


def _word_recurrence_features(codes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Encode the gap since each word last occurred in its text, and whether its bigram repeats."""
    order = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    previous, current = order[:-1], order[1:]
    is_repeat = (codes[previous] == codes[current]) & (
        row_indices[previous] == row_indices[current]
    )
    gaps = np.zeros(len(codes), np.int64)
    gaps[current] = (current - previous) * is_repeat
    _, exponents = np.frexp(gaps)
    is_repeated_bigram = (gaps > 0) & (gaps == np.roll(gaps, 1))
    return np.minimum(exponents, RECURRENCES // 2 - 1) * 2 + is_repeated_bigram


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to TF-IDF weights in place, L2-normalizing each feature group separately."""
    np.sqrt(counts, out=counts)
    counts *= idf
    for start, stop in pairwise(lengths_to_offsets([WORDS, SHAPES, RECURRENCES])):
        _l2_normalize(counts[:, start:stop])
    return counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)

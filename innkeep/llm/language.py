"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts of every length up to the model order. A text is assigned
the language whose static tree encodes it in the fewest bits, using escape method C and full
exclusion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.arrays import find, to_utf8_bytes
from innkeep.llm.rows import add_columns, column, map_slices, to_valid_utf8
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import with_running_aggregates, total
from innkeep.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_ORDER = 6
_LETTER_PATTERN = r"\p{L}"
_SPACE_BYTE = ord(" ")
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    np.uint8,
)


class _ContextLevel(NamedTuple):
    """Statistics for one context length. An n-gram packs a context and its next byte into an int."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count, in the next shorter context, of the bytes seen after each context.
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language, built from its sorted highest-order n-grams and counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.bytes_learned = int(counts.sum())
        self._levels: dict[int, _ContextLevel] = {}
        for length in range(order, -1, -1):
            contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
            suffixes, suffix_indices = np.unique(
                _last_bytes(ngrams, length), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_indices, counts)
            totals = np.bincount(context_indices, counts)
            escapes = np.bincount(context_indices)
            excluded = np.bincount(context_indices, suffix_counts[suffix_indices])
            self._levels[length] = _ContextLevel(
                ngrams, counts, contexts, totals, escapes, excluded
            )
            ngrams, counts = suffixes, suffix_counts

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte, including escapes from longer contexts."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in self._levels.items():
            suffixes = _last_bytes(ngrams[pending], length + 1)
            node, has_context = find(level.contexts, suffixes >> 8)
            edge, has_ngram = find(level.grams, suffixes)
            denominator = level.totals[node] + level.escapes[node] - excluded
            probability = (
                np.where(has_ngram, level.counts[edge], level.escapes[node])
                / denominator
            )
            bits[pending] -= np.log2(np.where(has_context, probability, 1))
            pending = pending[~has_ngram]
            excluded = np.where(has_context, level.excluded[node], 0)[~has_ngram]
        bits[pending] += np.log2(256 - self._levels[0].escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per text (rows) and language (columns), and the bytes encoded per text."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        lengths = np.diff(offsets)
        unique_ngrams = np.asarray(encoded.dictionary)
        codes = np.asarray(encoded.indices, np.intp)
        sort_indices = np.argsort(unique_ngrams)
        costs = np.empty(len(unique_ngrams))
        bits = np.zeros((len(texts), len(self.trees)))
        for i, tree in enumerate(self.trees.values()):
            costs[sort_indices] = tree.code_lengths(unique_ngrams[sort_indices])
            bits[lengths > 0, i] = np.add.reduceat(
                costs[codes], offsets[:-1][lengths > 0]
            )
        return bits, lengths

    def predict(self, texts: pa.Array) -> list:
        if not self.trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            ]
        bits, lengths = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        return [
            pc.if_else(
                has_letter,
                pa.array(list(self.trees)).take(bits.argmin(axis=1)),
                UNDETERMINED,
            ),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(min_bits / np.maximum(lengths, 1), mask=~has_letter),
        ]


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    max_training_bytes: int = 64 << 20,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in each language's texts.

    `max_training_bytes` is split equally among the languages, and each samples whole texts in hash
    order until it reaches its quota. This bounds the model size, which is at most one n-gram per
    training byte and context length. Rows with a null label or no letters are ignored, and texts
    are deduplicated per label.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    examples = docs.select(
        to_valid_utf8(text_column).alias("text"),
        column(label_column).cast("string").alias("label"),
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    with scratch_scope(docs.sparkSession):
        sample = _sample_training_texts(examples, max_training_bytes)
        partial_counts = map_slices(
            sample, partial(_count_ngrams, order), "label string, gram bigint, n bigint"
        )
        counts = (
            partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
    trees = {}
    for language in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["label"], language)).sort_by("gram")
        trees[language] = ContextTree(
            np.asarray(lang_counts["gram"]), np.asarray(lang_counts["n"]), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score` among the model's languages, and `bits_per_byte`.

    Texts are scored in full after lowercasing and collapsing each run of ASCII non-letters to one
    space. A text that is null or has no letters gets `und` with score 0, as does every text if the
    model is empty. Ties are broken alphabetically. Each row is scored independently of other rows
    and columns, and existing columns with the output names are overwritten. No shuffle is needed.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return add_columns(docs, [to_valid_utf8(text_column)], model.predict, schema)


def _sample_training_texts(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample each label's distinct texts in hash order until its byte quota is reached.

    Only hashes and sizes are sorted, and the sample does not depend on partitioning.
    """
    hashed = examples.withColumn("draw", F.xxhash64("text"))
    sizes = hashed.select("label", "draw", F.octet_length("text").alias("size"))
    sizes = materialize(sizes.distinct())
    num_labels = sizes.select("label").distinct().count()
    cumulative = with_running_aggregates(
        sizes, ["label"], ["draw"], filled=total(F.col("size"))
    )
    within_quota = cumulative.filter(
        (F.col("filled") - F.col("size")) * num_labels < max_bytes
    )
    cutoffs = materialize(
        within_quota.groupBy("label").agg(F.max("draw").alias("last"))
    )
    sampled = lookup_join(hashed, cutoffs, "label", "inner").filter("draw <= last")
    return sampled.select("text", "label").distinct()


def _count_ngrams(order: int, texts: pa.Array, labels: pa.Array) -> list[pa.Array]:
    parts = []
    for label in labels.unique():
        ngrams, _ = _extract_ngrams(texts.filter(pc.equal(labels, label)), order)
        counts = pc.value_counts(pa.array(ngrams))
        parts.append([pa.repeat(label, len(counts)), *counts.flatten()])
    return [pa.concat_arrays(chunks) for chunks in zip(*parts)]


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the `order` bytes before it, left-padding each text with spaces."""
    data, offsets = to_utf8_bytes(pc.utf8_lower(texts))
    data = _LETTER_BYTE_TABLE[data]
    follows_space = np.append(True, data == _SPACE_BYTE)
    follows_space[offsets] = True
    is_extra_space = follows_space[:-1] & (data == _SPACE_BYTE)
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)

    packed = np.zeros((len(data), 8), np.uint8)
    lengths = np.diff(offsets)
    packed[:, 0] = data
    for lag in range(1, order + 1):
        packed[1:, lag] = packed[:-1, lag - 1]
        packed[offsets[:-1][lengths > 0], lag] = _SPACE_BYTE
    return packed.view("<i8").ravel(), offsets


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)

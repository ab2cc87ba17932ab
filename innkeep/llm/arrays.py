"""Flat NumPy views of Arrow string and list arrays, for use on executors.

A batch of sequences is stored as a `values` array and an `offsets` array: sequence `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is much faster than `np.unique`."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each target, returning its position and whether it was found there."""
    if not len(sorted_values):
        return np.zeros(targets.shape, np.int64), np.zeros(targets.shape, bool)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == targets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of numeric lists. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector and to at least `min_width`."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of strings. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts; `codes` are indices into `vocabulary`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. Null texts yield no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = np.asarray(word_lists.offsets, np.int64)
    non_empty = np.asarray(pc.binary_length(words)) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return WordBatch(np.asarray(encoded.indices), offsets, encoded.dictionary)

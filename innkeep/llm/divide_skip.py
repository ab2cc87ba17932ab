"""T-occurrence search over one block's posting lists with DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush, heapreplace

import numpy as np

from innkeep.llm.arrays import find, offsets_to_row_indices

# Cost of a binary search probe relative to a heap operation; sets how many lists count as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each term to a sorted posting list of the documents that contain it."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray):
        self._stride = len(offsets)
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._postings = np.sort(
            term_ids * self._stride + offsets_to_row_indices(offsets)
        )
        self._documents = (self._postings % self._stride).tolist()

    def search(
        self, query: np.ndarray, first_doc: int, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Return the documents `first_doc + i` containing at least `min_overlap[i]` query terms."""
        no_matches = np.empty(0, np.int64)
        term_ids, is_indexed = find(self._terms, query)
        bases = term_ids[is_indexed] * self._stride
        if not len(min_overlap) or len(bases) < (threshold := int(min_overlap.min())):
            return no_matches
        stop = first_doc + len(min_overlap)
        starts = np.searchsorted(self._postings, bases + first_doc)
        lengths = np.searchsorted(self._postings, bases + stop) - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < threshold:
            return no_matches

        n_long = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log(lengths.max()) + 1))
        )
        long_lists = np.sort(longest_first[:n_long])
        short_lists = longest_first[n_long:]
        spans = zip(starts[short_lists].tolist(), lengths[short_lists].tolist())
        posting_lists = [
            self._documents[start : start + length] for start, length in spans
        ]
        merged = merge_skip(posting_lists, threshold - n_long, stop)
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T

        missing = min_overlap[candidates - first_doc] - counts
        candidates = candidates[missing <= n_long]
        missing = missing[missing <= n_long]
        _, has_term = find(self._postings, bases[long_lists, None] + candidates)
        return candidates[has_term.sum(axis=0) >= missing]


def merge_skip(
    posting_lists: list[list[int]], threshold: int, stop: int
) -> list[tuple[int, int]]:
    """Return `(doc_id, count)` for each document in at least `threshold` sorted posting lists.

    All ids must be less than `stop`. When the smallest id misses the threshold, no id before the
    head of the `threshold`-th list can qualify, so the preceding lists skip ahead to it.
    """
    n_lists = len(posting_lists)
    if n_lists < threshold:
        return []
    posting_lists = [[*doc_ids, stop] for doc_ids in posting_lists]
    # Heap entries pack the doc id and list index into one int, which compares faster than a tuple.
    heap = [doc_ids[0] * n_lists + i for i, doc_ids in enumerate(posting_lists)]
    heapify(heap)
    cursors, matches = [0] * n_lists, []
    while (doc_id := heap[0] // n_lists) < stop:
        count, base = 0, doc_id * n_lists
        while (i := heap[0] - base) < n_lists:
            count += 1
            cursors[i] += 1
            heapreplace(heap, posting_lists[i][cursors[i]] * n_lists + i)
        if count >= threshold:
            matches.append((doc_id, count))
            continue
        lists_to_advance = [heappop(heap) % n_lists for _ in range(threshold - 1)]
        target = heap[0] // n_lists
        for i in lists_to_advance:
            cursors[i] = bisect_left(posting_lists[i], target, cursors[i])
            heappush(heap, posting_lists[i][cursors[i]] * n_lists + i)
    return matches

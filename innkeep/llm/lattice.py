"""Sample paths through a subword lattice using forward filtering, backward sampling (FFBS).

Position `p` is the boundary after `p` bytes. All pieces that end at a position are suffixes of
the longest one, so the lattice is stored as a single array of longest pieces. It splits into
independent segments wherever no piece spans a position, and processing is vectorized across all
segments of a batch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cache, cached_property

import numpy as np

from innkeep.llm.arrays import splitmix64

NONE = -1
# A lattice needs about 100x the memory of its text, so it is built in windows of about this size.
WINDOW_BYTES = 512 << 10
# Longer segments, such as runs of one letter, are too rare to vectorize well; a loop is faster.
LONG_STRETCH = 128


class PieceLattice:
    """Lattice sampler for a vocabulary of `pieces` (bytes to id) with a `fallback` id per byte."""

    def __init__(self, pieces: Mapping[bytes, int], fallback: Sequence[int], size: int):
        self._fallback = np.array(fallback, np.int32)
        self._lengths = np.ones(size, np.int64)
        self._next_shorter = np.full(size, NONE)
        self._is_character = np.zeros(size, bool)
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        for piece_bytes, piece in pieces.items():
            suffixes = (pieces.get(piece_bytes[i:]) for i in range(1, len(piece_bytes)))
            self._next_shorter[piece] = next(
                (s for s in suffixes if s is not None), NONE
            )
            self._lengths[piece] = len(piece_bytes)
            self._is_character[piece] = len(piece_bytes.decode()) == 1
            self._may_join[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True

        # Number the trie nodes so that the root and other internal nodes come before the leaves.
        prefixes = sorted(
            {piece_bytes[:i] for piece_bytes in pieces for i in range(len(piece_bytes))}
        )
        nodes = {path: i for i, path in enumerate(dict.fromkeys([*prefixes, *pieces]))}
        self._inner = len(prefixes)
        self._piece_at = np.array([pieces.get(path, NONE) for path in nodes], np.int32)
        self._edges = np.array(
            [nodes[path[:-1]] * 256 + path[-1] for path in nodes if path]
        )

    @cached_property
    def _children(self) -> np.ndarray:
        """Trie transition table: entry `node * 256 + byte` is the child node, or 0 if none."""
        children = np.zeros(self._inner * 256, np.int32)
        children[self._edges] = np.arange(1, len(self._edges) + 1)
        return children

    def sample(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text in proportion to `exp` of its summed `weights`.

        Input and output are flat arrays with offsets. A sample depends only on the text and its seed.
        """
        # The random number at a position is a hash of the text's seed and the offset within the text.
        rng_offsets = seeds - offsets[:-1]
        sampled = np.full(len(data) + 1, NONE, np.int32)
        start = 0
        while start < len(data):
            stop = self._next_gap(data, start + WINDOW_BYTES)
            window_offsets = np.clip(offsets, start, stop) - start
            self._draw(
                data[start:stop],
                window_offsets,
                rng_offsets + start,
                weights,
                sampled[start : stop + 1],
            )
            start = stop
        ends = np.flatnonzero(sampled != NONE)
        return sampled[ends], np.searchsorted(ends, offsets, "right")

    def _next_gap(self, data: np.ndarray, position: int) -> int:
        """Return the first boundary at or after `position` that no piece or character can span."""
        while (
            position < len(data) and self._may_join[data[position - 1], data[position]]
        ):
            position += 1
        return min(position, len(data))

    def _draw(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        rng_offsets: np.ndarray,
        weights: np.ndarray,
        sampled: np.ndarray,
    ) -> None:
        """Sample one window, writing each piece to `sampled` at its end position."""
        longest, boundaries = self._build(data, offsets)
        rng_offsets = np.repeat(
            rng_offsets, np.diff(np.searchsorted(boundaries[:-1], offsets))
        )
        segments = np.stack([boundaries[:-1], boundaries[1:], rng_offsets])
        is_long = np.diff(boundaries) > LONG_STRETCH
        for start, stop, rng_offset in segments[:, is_long].T:
            uniforms = _uniform_from_counters(rng_offset + np.arange(start, stop + 1))
            span = slice(start, stop + 1)
            self._draw_alone(
                longest[span].tolist(), uniforms.tolist(), weights, sampled[span]
            )

        starts, positions, rng_offsets = (row[~is_long] for row in segments)
        forward = self._filter(longest, starts, positions, weights)
        while len(positions):
            uniforms = _uniform_from_counters(rng_offsets + positions)
            pieces = self._choose(
                positions, longest[positions], uniforms, forward, weights
            )
            sampled[positions] = pieces
            positions = positions - self._lengths[pieces]
            active = np.flatnonzero(positions > starts)
            starts = starts[active]
            positions = positions[active]
            rng_offsets = rng_offsets[active]

    def _draw_alone(
        self,
        longest: list[int],
        uniforms: list[float],
        weights: np.ndarray,
        sampled: np.ndarray,
    ) -> None:
        """Run forward filtering and backward sampling on a single segment in a scalar loop."""

        @cache
        def get_suffix_pieces(piece: int) -> list[tuple[int, int, float]]:
            entry = (piece, int(self._lengths[piece]), float(weights[piece]))
            return (
                []
                if piece == NONE
                else [entry, *get_suffix_pieces(int(self._next_shorter[piece]))]
            )

        forward = [0.0]
        for longest_piece in longest[1:]:
            scores = [
                forward[-length] + weight
                for _, length, weight in get_suffix_pieces(longest_piece)
            ] or [0.0]
            max_score = max(scores)
            forward.append(
                max_score
                + math.log(sum([math.exp(score - max_score) for score in scores]))
            )
        position = len(longest) - 1
        while position:
            uniform = uniforms[position]
            for piece, length, weight in get_suffix_pieces(longest[position]):
                uniform -= math.exp(
                    forward[position - length] + weight - forward[position]
                )
                if uniform < 0:
                    break
            sampled[position] = piece
            position -= length

    def _build(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest piece ending at each position, and the boundaries no piece spans."""
        longest = np.full(len(data) + 1, NONE)
        max_ends = np.arange(1, len(data) + 1)
        # Byte 255 never occurs in UTF-8, so it is a sentinel that stops trie traversal between texts.
        next_bytes = np.append(data, np.uint8(255))
        next_bytes[offsets] = 255
        is_lead_byte = (data & 0xC0) != 0x80
        char_starts = np.flatnonzero(is_lead_byte)
        in_vocab = np.zeros(len(data), bool)
        ends = char_starts + 1
        nodes = self._children.take(data[char_starts])
        length = 1
        while len(ends):
            pieces = self._piece_at.take(nodes)
            hits = np.flatnonzero(pieces != NONE)
            pieces, stops = pieces[hits], ends[hits]
            longest[stops], max_ends[stops - length] = pieces, stops
            in_vocab[stops[self._is_character.take(pieces)] - length] = True
            active = np.flatnonzero((nodes > 0) & (nodes < self._inner))
            ends = ends[active]
            nodes = self._children.take(nodes[active] * 256 + next_bytes[ends])
            ends, length = ends + 1, length + 1
        if not in_vocab[char_starts].all():
            unknown = np.flatnonzero(
                ~in_vocab[char_starts][np.cumsum(is_lead_byte) - 1]
            )
            longest[unknown + 1] = self._fallback[data[unknown]]
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        return longest, np.flatnonzero(np.append(True, is_boundary))

    def _filter(
        self,
        longest: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log total weight of all paths from the segment start to each position.

        Row 0 is for paths that end at the position. Row 1 is for paths that continue from it, and
        resets to 0 at segment boundaries.
        """
        forward = np.zeros((2, len(longest)))
        incoming, outgoing = forward
        frontier = starts + 1
        while len(frontier):
            positions = frontier[longest[frontier] != NONE]
            pieces = longest[positions]
            log_sums = outgoing[positions - self._lengths[pieces]] + weights[pieces]
            pending = np.arange(len(positions))
            while len(
                remaining := np.flatnonzero(
                    (pieces := self._next_shorter[pieces]) != NONE
                )
            ):
                pending = pending[remaining]
                pieces = pieces[remaining]
                scores = (
                    outgoing[positions[pending] - self._lengths[pieces]]
                    + weights[pieces]
                )
                log_sums[pending] = np.logaddexp(log_sums[pending], scores)
            incoming[positions] = log_sums
            active = np.flatnonzero(frontier < stops)
            frontier, stops = frontier[active], stops[active]
            outgoing[frontier] = incoming[frontier]
            frontier += 1
        return forward

    def _choose(
        self,
        positions: np.ndarray,
        pieces: np.ndarray,
        uniforms: np.ndarray,
        forward: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sample the piece ending at each position, trying candidates from longest to shortest."""
        incoming, outgoing = forward
        chosen, pending = pieces.copy(), np.arange(len(positions))
        while len(pending):
            scores = outgoing[positions - self._lengths[pieces]] + weights[pieces]
            uniforms = uniforms - np.exp(scores - incoming[positions])
            pieces = self._next_shorter[pieces]
            remaining = np.flatnonzero((uniforms >= 0) & (pieces != NONE))
            pending, positions, pieces, uniforms = (
                a[remaining] for a in (pending, positions, pieces, uniforms)
            )
            chosen[pending] = pieces
        return chosen


def _uniform_from_counters(counters: np.ndarray) -> np.ndarray:
    """Hash each counter to a uniform pseudorandom number in [0, 1)."""
    return (splitmix64(counters) >> 11) * 2.0**-53

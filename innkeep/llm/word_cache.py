"""Encode texts with a `tokenizers` tokenizer, caching the token ids of each distinct word."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from innkeep.llm.arrays import to_list_array, lengths_to_offsets, split_words

# The cache is cleared once it exceeds this many words.
MAX_WORDS = 2_000_000
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_MARKS = "!#$%&*,.:;?"
# Synthetic text to detect tokenizers that merge words, preserve whitespace or are case-sensitive.
_PROBE = "  The  U.S. Army's\tÉcole,\r\nNew York?! It costs 1 200.50$\v(so-so) THEY said...\f ok; "


class CachedWordTokenizer:
    """Caching wrapper that returns the same ids as encoding whole texts without special tokens.

    Many tokenizers discard whitespace, lowercase the input and split off trailing punctuation.
    For those, a text's ids are the concatenated ids of its normalized words, which are cached.
    Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._spelling = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in _LETTERS
        }
        self._forget()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        unsafe_token_pattern = re.compile(f"^[{_LETTERS}{_MARKS}]+$|\\s")
        probe = pa.array([_PROBE])
        self.by_word = not any(map(unsafe_token_pattern.search, added_tokens)) and (
            self._encode_by_word(probe).equals(self._encode_whole(probe))
        )
        if self.by_word and hasattr(tokenizer.model, "_resize_cache"):
            # Disable the model's own cache: it would never be hit, and its memory outlives the model.
            tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text produces an empty list."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = (
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(text_ids, np.int32) for text_ids in ids], pa.list_(pa.int32())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        codes, offsets, words = split_words(texts)
        part_codes, part_offsets, parts = split_words(_normalize_simple_words(words))
        return _concat_lists_by_code(
            _concat_lists_by_code(self._look_up(parts), part_codes, part_offsets),
            codes,
            offsets,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_WORDS:
            self._forget()
        # Probe with the cached words so that the hash table is built from the smaller side.
        input_indices = np.asarray(pc.index_in(self._words, words).fill_null(-1))
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._ask(uncached_words.to_numpy(False).tolist())]
        )
        return self._ids.take(cache_indices)

    def _ask(self, words: list[str]) -> pa.ListArray:
        """Tokenize words, passing letter-only words directly to the model, which is much faster."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                encode(word, add_special_tokens=False).ids
                if word.strip(_LETTERS)
                else [token.id for token in tokenize(word.translate(self._spelling))]
            )
            for word in words
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _normalize_simple_words(words: pa.Array) -> pa.Array:
    """Normalize simple words such as `Hotel,` to `hotel ,`, leaving all other words unchanged."""
    is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$")
    letters = pc.ascii_lower(pc.ascii_rtrim(words, _MARKS))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    return pc.if_else(
        is_simple, pc.binary_join_element_wise(letters, punctuation, " "), words
    )


def _concat_lists_by_code(
    lists: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each sequence of dictionary codes, concatenate the lists at those indices."""
    selected = lists.take(codes)
    return to_list_array(selected.values, np.asarray(selected.offsets)[offsets])

"""Redaction of PII and of terms that could re-identify it (Sánchez and Batet, 2016).

Masking an address is not enough if a nearby name only ever co-occurs with that address. The
identifiers in a document are its protected entities. The disclosure risk of a term `t` for an
entity `c` is estimated from corpus-wide document frequencies, as the fraction of the entity's
information content that the term carries:

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

A word above the disclosure threshold is generalized to its stem, or redacted if the stem is too.

A term's co-occurrence count with an entity cannot exceed the entity's document frequency. In a
corpus of `N` documents, its disclosure can therefore exceed `max_disclosure` only if

    with_term < with_entity * (N / with_entity) ** (1 - max_disclosure)

Only terms within this bound are joined to the entity, which prunes pairs with no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.arrays import (
    distinct,
    offsets_to_row_indices,
    split_words,
    hash_texts,
    to_utf8_bytes,
)
from innkeep.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    Span,
    entity,
    find_identifiers,
    replace_spans,
)
from innkeep.llm.rows import add_columns, column, map_slices, materialize_and_cleanup
from innkeep.operators.joins import lookup_join, salted_join
from innkeep.sources.scratch import materialize

STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[REMOVED]"
# Size, in 64-bit words, of the bitmap that tasks use to skip non-candidate terms.
BITMAP_WORDS = 1 << 20

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, replacement: string>>"
)
# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_WORD_BYTE_TABLE = np.array(
    [byte if _WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)], np.uint8
)


def sanitize(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    *,
    min_texts: int = 1,
    text_column: str = "text",
) -> DataFrame:
    """Add the `spans` that contain or disclose PII, and the redacted text as `sanitized`.

    Email, ip, card and phone spans come first, followed by a `term` span for every word whose
    disclosure exceeds `max_disclosure` for an entity in the same document. Co-occurrence is counted
    per document, regardless of position. By default a single text is sufficient evidence, since a
    word that appears nowhere else in the corpus uniquely identifies its entity. A higher
    `min_texts` requires that many distinct texts, which preserves rare words at some privacy risk.

    Documents without identifiers, including null or empty ones, have no spans and keep their text.
    Long texts are not truncated. Duplicate rows are all counted and returned. Other columns pass
    through, unless they share a name with an output column. Empty input produces empty output.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("spans", "sanitized")
    ]
    wrapped_df = docs.select(F.struct(*map(column, docs.columns)).alias("row"))
    text = F.make_valid_utf8(F.col("row")[text_column].cast("string"))
    scanned_df = add_columns(wrapped_df, [text], _detect_identifiers, _SPANS_SCHEMA)
    no_pii_df = scanned_df.filter(F.size("spans") == 0).withColumn("sanitized", text)
    pii_df = scanned_df.filter(F.size("spans") > 0).withColumn(
        "digest", F.unhex(F.md5(text))
    )
    # A unique row id lets joins spread a heavily duplicated text across partitions to avoid skew.
    pii_df = materialize(pii_df.withColumn("number", F.monotonically_increasing_id()))

    def build_risky_terms() -> DataFrame:
        texts = materialize(
            pii_df.groupBy(text.alias("text"), "spans", "digest").count()
        )
        num_docs = docs.count()
        mentions = _get_mentions_with_bounds(texts, num_docs, max_disclosure, min_texts)
        # Counting more documents can only lower disclosure, so the small subset with PII is enough
        # to rule out common terms. The remaining candidates are then counted over the full corpus.
        candidates = _find_rare_terms(
            texts, mentions, _term_counts(pii_df.select(text.alias("text")))
        )
        counts = materialize(
            _term_counts(
                wrapped_df.select(text.alias("text")), _build_term_bitmap(candidates)
            )
        )
        candidates = materialize(
            lookup_join(candidates, counts, "term")
            .filter("with_term <= bound")
            .drop("bound")
        )
        return _find_risky_terms(
            candidates, mentions, num_docs, max_disclosure, min_texts
        )

    flagged_df = lookup_join(
        pii_df, materialize_and_cleanup(docs.sparkSession, build_risky_terms), "digest"
    )
    inputs = [text, F.col("spans"), F.col("risky")]
    redacted_df = add_columns(
        flagged_df, inputs, _sanitize_batch, f"{_SPANS_SCHEMA}, sanitized string"
    )
    result_df = no_pii_df.unionByName(redacted_df.select(*no_pii_df.columns))
    return result_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "spans",
        "sanitized",
    )


def _get_mentions_with_bounds(
    texts: DataFrame, num_docs: int, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Return each text's entities, their document frequencies and the `bound` on their terms'.

    Entities that occur in exactly the same texts, such as directory entries, are disclosed by the
    same terms. They are merged into one `entity`, keyed by a 128-bit fingerprint of those texts.
    """
    schema = "digest binary, copies bigint, identifier string"
    mentions = materialize(map_slices(texts, _extract_mentions, schema))
    fingerprint_cols = (
        F.bit_xor(F.xxhash64(F.lit(half), "digest")).alias(half)
        for half in ("high", "low")
    )
    entities = mentions.groupBy("identifier").agg(
        F.struct(*fingerprint_cols).alias("entity"),
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
    )
    entities = entities.filter(F.col("texts") >= min_texts).drop("texts")
    merged_df = (
        lookup_join(mentions, entities, "identifier", "inner")
        .drop("identifier")
        .distinct()
    )
    bound = F.col("with_entity") * F.pow(
        F.lit(num_docs) / F.col("with_entity"), 1.0 - max_disclosure
    )
    return materialize(merged_df.withColumn("bound", F.ceil(bound)))


def _term_counts(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """Return each `term`'s document frequency as `with_term`, optionally filtered by a bitmap."""
    counts = map_slices(
        texts, partial(_count_terms_batch, bitmap), "term string, n bigint"
    )
    return counts.groupBy("term").agg(F.sum("n").alias("with_term"))


def _find_rare_terms(
    texts: DataFrame, mentions: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return a superset of each text's terms with counts within its largest entity `bound`."""
    bounds = mentions.groupBy("digest").agg(F.max("bound").alias("bound"))
    bounded_df = lookup_join(texts, bounds, "digest", "inner").select(
        "text", "digest", "bound"
    )
    explode_terms = partial(
        _explode_terms, _build_term_bitmap(counts, F.length(F.bin("with_term")) - 1)
    )
    return materialize(
        map_slices(
            bounded_df, explode_terms, "digest binary, bound bigint, term string"
        )
    )


def _find_risky_terms(
    candidates: DataFrame,
    mentions: DataFrame,
    num_docs: int,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Collect, as `risky`, the terms in each text that disclose an entity in the same text."""
    # The term hash lets the salted join spread a text with many terms across partitions.
    pairs = salted_join(
        candidates.withColumn("hash", F.xxhash64("term")), mentions, ["digest"]
    )
    pairs = materialize(pairs.filter("with_term <= bound").drop("hash", "bound"))
    cooccurrences = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.sum("copies").alias("together"), F.count("*").alias("texts")
    )
    information_content = F.log(F.lit(num_docs) / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    is_risky = (F.col("texts") >= min_texts) & (
        F.try_divide(pmi, information_content) > max_disclosure
    )
    risky_pairs = materialize(cooccurrences.filter(is_risky).select("entity", "term"))
    matched_df = lookup_join(pairs, risky_pairs, ["entity", "term"], "left_semi")
    return matched_df.groupBy("digest").agg(F.collect_set("term").alias("risky"))


def _build_term_bitmap(df: DataFrame, shift: Column | int = 0) -> np.ndarray:
    """Build a fixed-size membership bitmap of the `term` column. Joins drop any false positives.

    Shifting each term's bit by the log2 of its count produces a bitmap for `_count_lower_bounds`.
    """
    masks_df = map_slices(
        df.select("term", F.lit(shift)), _bitmap_masks, "cell bigint, bit bigint"
    )
    nonzero_words = (
        masks_df.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[np.asarray(nonzero_words["cell"])] = nonzero_words["bits"]
    return bitmap


def _bitmap_positions(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_texts(terms).view(np.int64)
    return (hashes >> 6) % BITMAP_WORDS, hashes & 63


def _bitmap_masks(
    terms: pa.Array, shifts: pa.Array | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    word_indices, bit_offsets = _bitmap_positions(terms)
    return word_indices, 1 << ((bit_offsets + np.asarray(shifts)) & 63)


def _might_contain(bitmap: np.ndarray, terms: pa.Array) -> np.ndarray:
    word_indices, masks = _bitmap_masks(terms)
    return bitmap[word_indices] & masks != 0


def _count_lower_bounds(bitmap: np.ndarray, terms: pa.Array) -> np.ndarray:
    """Return each term's count rounded down to a power of two. Collisions can only lower it."""
    word_indices, bit_offsets = _bitmap_positions(terms)
    bits = bitmap[word_indices].view(np.uint64)
    bit_offsets = bit_offsets.view(np.uint64)
    rotated = (bits >> bit_offsets) | (bits << (-bit_offsets & 63))
    return rotated & -rotated


def _detect_identifiers(texts: pa.Array) -> list[list]:
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)
    ):
        spans[row] = find_identifiers(texts[row].as_py())
    return [spans]


def _stem(word: str) -> str:
    return word[:STEM_LENGTH] + "*"


def _words_outside_spans(lower_text: str, spans: list[Span]) -> list[re.Match]:
    """Return the words that do not overlap any span."""
    covered = bytearray(len(lower_text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        word
        for word in _WORD_PATTERN.finditer(lower_text)
        if covered.find(1, *word.span()) < 0
    ]


def _documents(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[str, list[Span], list]]:
    lower_texts = pc.utf8_lower(texts).to_pylist()
    for text, lower_text, doc_spans in zip(
        texts.to_pylist(), lower_texts, spans.to_pylist()
    ):
        doc_spans = [Span(**span) for span in doc_spans]
        yield text, doc_spans, _words_outside_spans(lower_text, doc_spans)


def _extract_mentions(
    texts: pa.Array, spans: pa.Array, digests: pa.Array, copies: pa.Array
) -> list:
    """Return one row per (text, entity) pair."""
    row_indices, entities = [], []
    for row, (text, doc_spans) in enumerate(zip(texts.to_pylist(), spans.to_pylist())):
        doc_entities = dict.fromkeys(entity(text, Span(**span)) for span in doc_spans)
        row_indices += [row] * len(doc_entities)
        entities += doc_entities
    return [digests.take(row_indices), copies.take(row_indices), entities]


def _extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's distinct words and stems as (row indices, term indices, terms)."""
    data, offsets = to_utf8_bytes(pc.utf8_lower(texts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_WORD_BYTE_TABLE[data])]
    normalized = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        pa.string()
    )
    codes, offsets, words = split_words(normalized)
    prefixes = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH).dictionary_encode()
    terms = pa.concat_arrays(
        [words, pc.binary_join_element_wise(prefixes.dictionary, "*", "")]
    )
    row_bits = offsets_to_row_indices(offsets) << 32
    stem_codes = np.asarray(prefixes.indices) + len(words)
    packed_pairs = distinct(
        np.concatenate([row_bits | codes, row_bits | stem_codes[codes]])
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, terms


def _explode_terms(
    bitmap: np.ndarray, texts: pa.Array, digests: pa.Array, bounds: pa.Array
) -> list[pa.Array]:
    row_indices, term_indices, terms = _extract_distinct_terms(texts)
    mask = (
        _count_lower_bounds(bitmap, terms)[term_indices]
        <= np.asarray(bounds).view(np.uint64)[row_indices]
    )
    return [
        digests.take(row_indices[mask]),
        bounds.take(row_indices[mask]),
        terms.take(term_indices[mask]),
    ]


def _count_terms_batch(bitmap: np.ndarray | None, texts: pa.Array) -> list:
    """Return each term's document frequency within the batch."""
    _, term_indices, terms = _extract_distinct_terms(texts)
    mask = (
        np.ones(len(terms), bool) if bitmap is None else _might_contain(bitmap, terms)
    )
    return [terms.filter(mask), np.bincount(term_indices)[mask]]


def _sanitize_batch(texts: pa.Array, spans: pa.Array, risky: pa.Array) -> list[list]:
    all_spans, sanitized = [], []
    for (text, doc_spans, words), risky_terms in zip(
        _documents(texts, spans), risky.to_pylist()
    ):
        risky_terms = set(risky_terms or ())
        for word in words if risky_terms else ():
            if _stem(word[0]) in risky_terms or (
                word[0] in risky_terms and len(word[0]) <= STEM_LENGTH
            ):
                doc_spans.append(Span("term", *word.span(), REDACTION_PLACEHOLDER))
            elif word[0] in risky_terms:
                doc_spans.append(
                    Span("term", *word.span(), _stem(text[word.start() : word.end()]))
                )
        all_spans.append(doc_spans)
        sanitized.append(replace_spans(text, doc_spans))
    return [all_spans, sanitized]

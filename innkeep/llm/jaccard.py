"""Exact Jaccard self-join on word shingles, using T-occurrence search over posting lists.

1. All postings are packed into binary cells and shuffled by shingle to compute each posting list's
   length. Single-document lists are pruned, as are documents left with too few lists to match.
2. The remaining documents are partitioned into bounded blocks of similar documents. Two blocks are
   compared only if they share one of their documents' shortest lists, as every matching pair must
   (prefix filtering).
3. For each block pair, one block is indexed and the other's documents query it with DivideSkip.

Counting the edges in a large cluster of near-duplicates takes one search per pair of its blocks.
Finding its connected component does not: the blocks of oversized keys are first searched on their
own, and two blocks are then compared only if they could merge components that are still separate.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.arrays import (
    to_list_array,
    distinct,
    find,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    hash_texts,
)
from innkeep.llm.divide_skip import InvertedIndex
from innkeep.llm.groups import (
    EDGE_SUMMARY_SCHEMA,
    label_components,
    select_representatives,
    summarize_edges,
)
from innkeep.llm.rows import (
    column,
    map_slices,
    deduplicate_by_id,
    materialize_and_cleanup,
)
from innkeep.operators.components import connected_components
from innkeep.operators.joins import lookup_join
from innkeep.operators.skew import get_shuffle_partitions
from innkeep.sources.scratch import materialize

BUCKET_POSTINGS = 1_500_000
BLOCK_POSTINGS = 500_000
# A shingle in at least this many sampled documents is a hot key, and its postings are salted across
# all buckets. Sampling only affects partitioning; it never changes which documents match.
HOT_SIGHTINGS = 8
MAX_HOT_SHINGLES = 1_000_000
# Rounds of re-blocking for documents with oversized keys; the overlap connects their blocks.
DEALS = 2
# A posting list id packs a length class, a bucket and an index within it, so short lists sort first.
_GRADE_SHIFT = 56
_BUCKET_SHIFT = 28
_HOT_GRADE = 127


def find_jaccard_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = 256,
    sample_every: int = 4096,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document with its id, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other documents it matches directly). Text is
    split on ASCII whitespace with A-Z lowercased; shingles of `words` words are compared by their
    64-bit hashes.

    A text with fewer words forms a single shingle. A null text, or one without words, matches
    nothing. Long texts are not truncated, and the threshold is inclusive. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input gives empty
    output. `block_documents` and `sample_every` only affect partitioning, not the result.
    """
    find_edges = partial(_find_all_edges, block_documents)
    return _find_groups(
        docs, words, threshold, id_column, text_column, sample_every, find_edges
    )


def find_jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = 256,
    sample_every: int = 4096,
) -> DataFrame:
    """Return the same result as `find_jaccard_groups`, without `n_links`.

    Documents already known to be in the same component are not compared, so the cost of a large
    cluster of near-duplicates is linear in its size rather than quadratic.
    """
    find_edges = partial(_find_spanning_edges, block_documents)
    groups = _find_groups(
        docs, words, threshold, id_column, text_column, sample_every, find_edges
    )
    return groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the smallest-id document of each `find_jaccard_groups` group, with all its columns."""
    docs = deduplicate_by_id(docs, id_column)
    groups = find_jaccard_components(docs, words, threshold, id_column, text_column)
    duplicate_ids = groups.filter(column(id_column) != F.col("component_id")).select(
        id_column
    )
    # A shuffle hash join on the ids avoids sorting the texts.
    deduplicated = docs.join(duplicate_ids.hint("shuffle_hash"), id_column, "left_anti")
    return deduplicated.select(*map(column, docs.columns))


def compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    codes, offsets, vocabulary = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    # Zero padding after each text stops shingles from spanning two texts and pads out short texts.
    starts = lengths_to_offsets(lengths + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_texts(vocabulary)[codes]
    shingles = np.zeros(starts[-1], np.uint64)
    for step in range(words):
        shingles = splitmix64(shingles + padded[step : step + len(shingles)])
    shingles, counts = shingles.view(np.int64), np.maximum(
        lengths - words + 1, lengths > 0
    )
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _find_groups(
    docs: DataFrame,
    words: int,
    threshold: float,
    id_column: str,
    text_column: str,
    sample_every: int,
    find_edges: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        column(text_column).cast("string").alias("text"),
        column(id_column).cast("bigint").alias("id"),
    )

    def build_groups() -> DataFrame:
        unique_docs = deduplicate_by_id(texts, "id")
        profiles = materialize(
            map_slices(
                unique_docs,
                partial(_profile_documents, words, sample_every),
                "id bigint, spread bigint, size bigint, fingerprint binary, sampled array<bigint>",
            )
        )
        members = profiles.select("id", "size", "fingerprint")
        representatives = select_representatives(members, "size").join(
            profiles.select("id", "spread"), "id"
        )
        representatives = materialize(representatives)
        sets = materialize(
            _find_shared_posting_lists(
                unique_docs, profiles, representatives, words, ratio
            )
        )
        labelled = label_components(members, representatives, find_edges(sets, ratio))
        return labelled.select("id", "size", "component_id", "n_links")

    groups = materialize_and_cleanup(docs.sparkSession, build_groups)
    return groups.toDF(id_column, "n_shingles", "component_id", "n_links")


def _profile_documents(
    words: int, sample_every: int, texts: pa.Array, ids: pa.Array
) -> list:
    sets = compute_shingle_sets(texts, words)
    id_hashes = _non_negative_hash(np.asarray(ids))
    fingerprints = [
        xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
        for hashes in sets
    ]
    sampled = [
        None if remainder else hashes
        for hashes, remainder in zip(sets, id_hashes % sample_every)
    ]
    return [ids, id_hashes, [len(hashes) for hashes in sets], fingerprints, sampled]


def _find_shared_posting_lists(
    texts: DataFrame,
    profiles: DataFrame,
    representatives: DataFrame,
    words: int,
    ratio: Fraction,
) -> DataFrame:
    """Return the representatives that may have a match, each with its shared posting `lists`."""
    spark = texts.sparkSession
    num_postings = profiles.agg(F.sum("size")).first()[0] or 0
    buckets = max(get_shuffle_partitions(spark), num_postings // BUCKET_POSTINGS + 1)
    sample_counts = (
        profiles.select(F.explode("sampled").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    top_shingles = sample_counts.filter(F.col("count") >= HOT_SIGHTINGS).orderBy(
        F.desc("count"), "shingle"
    )
    top_shingles = np.asarray(
        top_shingles.limit(MAX_HOT_SHINGLES).toArrow()["shingle"], np.int64
    )
    hot = np.sort(top_shingles)

    by_shingle = map_slices(
        texts,
        partial(_partition_postings, words, buckets, hot),
        "bucket bigint, ids binary, terms binary",
    )
    by_document = by_shingle.groupBy("bucket").applyInArrow(
        lambda cells: _assign_posting_list_ids(cells, buckets, hot), by_shingle.schema
    )
    bucketed_docs = representatives.select(
        F.pmod("spread", buckets).alias("bucket"), "id", "size", "copies"
    )
    return (
        by_document.groupBy("bucket")
        .cogroup(bucketed_docs.groupBy("bucket"))
        .applyInArrow(
            lambda cells, documents: _collect_posting_lists(cells, documents, ratio),
            "id bigint, size bigint, copies bigint, lists array<bigint>, short int, home bigint",
        )
    )


def _partition_postings(
    words: int, buckets: int, hot: np.ndarray, texts: pa.Array, ids: pa.Array
) -> list[pa.Array]:
    sets = compute_shingle_sets(texts, words)
    shingles = np.concatenate(sets)
    ids = np.repeat(np.asarray(ids), [len(hashes) for hashes in sets])
    _, is_hot = find(hot, shingles)
    return _pack_buckets(
        _non_negative_hash(shingles + ids * is_hot) % buckets, ids, shingles
    )


def _assign_posting_list_ids(
    cells: pa.Table, buckets: int, hot: np.ndarray
) -> pa.Table:
    """Assign ids to a bucket's shared posting lists and re-bucket the postings by document."""
    ids, shingles = _unpack_postings(cells)
    shingles, inverse, lengths = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    length_classes = (2 * np.log2(lengths)).astype(np.int64)
    bucket = cells["bucket"][0].as_py()
    list_ids = (
        length_classes << _GRADE_SHIFT
        | bucket << _BUCKET_SHIFT
        | np.cumsum(lengths > 1)
    )
    hot_indices, is_hot = find(hot, shingles)
    list_ids[is_hot] = _HOT_GRADE << _GRADE_SHIFT | hot_indices[is_hot]
    is_shared = (is_hot | (lengths > 1))[inverse]
    ids = ids[is_shared]
    list_ids = list_ids[inverse[is_shared]]
    return pa.table(
        _pack_buckets(_non_negative_hash(ids) % buckets, ids, list_ids),
        cells.column_names,
    )


def _collect_posting_lists(
    cells: pa.Table, documents: pa.Table, ratio: Fraction
) -> pa.Table:
    """Collect the posting lists of each document that has enough to match, shortest first.

    `short` is the prefix length: any match appears in one of the first `short` lists. `home` is the
    blocking key, a MinHash of the remaining lists that near-duplicates usually share.
    """
    ids, lists = _unpack_postings(cells)
    order = np.lexsort([lists, ids])
    ids = ids[order]
    doc_ids = np.asarray(documents["id"])
    starts = np.searchsorted(ids, doc_ids)
    lengths = np.searchsorted(ids, doc_ids, "right") - starts
    prefix_lengths = lengths - _min_overlap(np.asarray(documents["size"]), ratio) + 1
    is_candidate = prefix_lengths > 0
    lists = lists[order[concat_ranges(starts[is_candidate], lengths[is_candidate])]]
    offsets, prefix_lengths, hashes = (
        lengths_to_offsets(lengths[is_candidate]),
        prefix_lengths[is_candidate],
        _non_negative_hash(lists),
    )
    blocking_keys = [
        hashes[start:stop].min()
        for start, stop in zip(offsets[:-1] + prefix_lengths - 1, offsets[1:])
    ]
    return (
        documents.select(["id", "size", "copies"])
        .filter(is_candidate)
        .append_column("lists", to_list_array(lists, offsets))
        .append_column("short", pa.array(prefix_lengths, pa.int32()))
        .append_column("home", pa.array(blocking_keys, pa.int64()))
    )


def _find_all_edges(
    block_documents: int, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return edge summaries that cover every edge exactly once."""
    singletons = sets.withColumn("group", F.col("id"))
    return _searched(
        _assign_block_pairs(_assign_blocks(singletons, block_documents)), ratio
    )


def _find_spanning_edges(
    block_documents: int, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return edge summaries that cover enough edges to span every connected component."""
    oversized_keys = _find_oversized_keys(sets, "home", block_documents)
    if oversized_keys.isEmpty():
        return _find_all_edges(block_documents, sets, ratio)
    suffix_lists = F.slice("lists", F.col("short"), F.size("lists"))
    rehashed = (
        lookup_join(sets, oversized_keys, "home", "left_semi")
        .withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(DEALS))))
        .withColumn(
            "home",
            F.array_min(F.transform(suffix_lists, lambda x: F.xxhash64("deal", x))),
        )
    )
    cells = _assign_blocks(rehashed, block_documents).selectExpr(
        "block", "id", "size", "copies", "lists", "block AS indexed", "block AS asking"
    )
    intra_block_edges = materialize(_searched(cells, ratio))

    groups = connected_components(
        intra_block_edges.selectExpr("id AS a", "root AS b")
    ).toDF("id", "group")
    grouped = lookup_join(sets, groups, "id").withColumn(
        "group", F.coalesce("group", "id")
    )
    # Give each large group dedicated blocks: a single document from another group would force its
    # block to be compared with all the others.
    with_parts = lookup_join(
        grouped, _find_oversized_keys(grouped, "group", block_documents), "group"
    )
    blocking_key = F.when(F.col("parts").isNull(), F.col("home")).otherwise(
        F.xxhash64("group")
    )
    blocks = _assign_blocks(
        with_parts.withColumn("home", blocking_key).drop("parts"), block_documents
    )
    return intra_block_edges.unionByName(_searched(_assign_block_pairs(blocks), ratio))


def _find_oversized_keys(sets: DataFrame, key: str, block_documents: int) -> DataFrame:
    """Return the keys that exceed one block's capacity, with the number of `parts` each needs."""
    load = F.greatest(F.count("*") / block_documents, F.sum("size") / BLOCK_POSTINGS)
    return materialize(
        sets.groupBy(key).agg(F.ceil(load).alias("parts")).filter("parts > 1")
    )


def _assign_blocks(sets: DataFrame, block_documents: int) -> DataFrame:
    """Assign each document a `block` from its blocking key (`home`), salting oversized keys."""
    salt = F.pmod(F.xxhash64("home", "id"), F.coalesce("parts", F.lit(1)))
    with_parts = lookup_join(
        sets, _find_oversized_keys(sets, "home", block_documents), "home"
    )
    return with_parts.withColumn("block", F.xxhash64("home", salt))


def _assign_block_pairs(sets: DataFrame) -> DataFrame:
    """Replicate each document to every block pair (`indexed`, `asking`) that includes its block.

    Blocks that share a prefix list are paired unless all their documents in that list belong to one
    `group`. The join goes through each block's group range (`span`), so pairs of blocks from the
    same group are never generated.
    """
    prefix_list = F.explode(F.slice("lists", 1, F.col("short"))).alias("list")
    group_ranges = (
        sets.select("block", "group", prefix_list)
        .groupBy("list", "block")
        .agg(F.expr("struct(min(group) AS low, max(group) AS high) AS span"))
    )
    other_ranges = group_ranges.selectExpr("list", "span AS other", "block AS partner")
    block_pairs = (
        group_ranges.join(other_ranges.select("list", "other").distinct(), "list")
        .filter("span < other OR span = other AND span.low < span.high")
        .join(other_ranges, ["list", "other"])
        .selectExpr(
            "least(block, partner) AS indexed", "greatest(block, partner) AS asking"
        )
        .distinct()
    )
    pairs_by_block = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("indexed", "asking")))
    )
    return sets.select("block", "id", "size", "copies", "lists").join(
        materialize(pairs_by_block), "block"
    )


def _searched(cells: DataFrame, ratio: Fraction) -> DataFrame:
    by_block_pair = cells.groupBy("indexed", "asking")
    return by_block_pair.applyInArrow(
        lambda block_pair: _search_block_pair(block_pair, ratio), EDGE_SUMMARY_SCHEMA
    )


def _search_block_pair(block_pair: pa.Table, ratio: Fraction) -> pa.Table:
    """Find the edges between two blocks, or within a block that is paired with itself."""
    block_pair = block_pair.sort_by([("block", "ascending"), ("size", "ascending")])
    (lists, offsets), sizes = flatten_lists(block_pair["lists"]), np.asarray(
        block_pair["size"]
    )
    num_indexed = pc.sum(pc.equal(block_pair["block"], block_pair["indexed"])).as_py()
    index = InvertedIndex(lists[: offsets[num_indexed]], offsets[: num_indexed + 1])
    starts = np.searchsorted(sizes[:num_indexed], _min_overlap(sizes, ratio))
    stops = np.searchsorted(
        sizes[:num_indexed], sizes * ratio.denominator // ratio.numerator, "right"
    )
    queries = np.arange(
        num_indexed if num_indexed < len(block_pair) else 0, len(block_pair)
    )
    overlap_ratio, matches = ratio / (1 + ratio), []
    for query in queries:
        start = int(starts[query])
        stop = min(stops[query], query)
        min_overlaps = _min_overlap(sizes[start:stop] + sizes[query], overlap_ratio)
        matches.append(
            index.search(
                lists[offsets[query] : offsets[query + 1]], start, min_overlaps
            )
        )
    query_indices = np.repeat(queries, [len(hits) for hits in matches])
    return summarize_edges(block_pair, query_indices, np.concatenate(matches))


def _min_overlap(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-sizes * share.numerator // share.denominator)


def _non_negative_hash(values: np.ndarray) -> np.ndarray:
    """Hash each value to a non-negative int64."""
    return (splitmix64(values) >> 1).view(np.int64)


def _pack_buckets(buckets: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return one row per bucket, with each 64-bit column packed into a binary cell."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = pa.py_buffer((np.append(starts, len(order)) * 8).astype(np.int32))
    cells = (
        pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values[order])]
        )
        for values in columns
    )
    return [pa.array(buckets[starts]), *cells]


def _unpack_postings(cells: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(cells[name].to_pylist()), np.int64)
        for name in ("ids", "terms")
    ]

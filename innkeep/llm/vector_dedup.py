"""Find near-duplicate embeddings with locality-sensitive hashing (LSH) and exact verification.

1. Quantize each distinct vector into two binary codes using independent random rotations.
2. Bucket the vectors in several hash tables, each keyed on a random subset of the first code's
   bits. Only codes are shuffled, and oversized buckets are split into blocks compared pairwise.
3. Within each bucket, compute an unbiased estimate of each pair's cosine similarity from the codes.
   A pair remains a candidate only if the estimate's upper confidence bound reaches the threshold.
4. Fetch vectors for candidate pairs only, and compute their cosine similarity in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.arrays import to_list_array, to_padded_matrix, splitmix64
from innkeep.llm.binary_codes import Quantizer
from innkeep.llm.groups import (
    EDGE_SUMMARY_SCHEMA,
    label_components,
    select_representatives,
    summarize_edges,
)
from innkeep.llm.rows import (
    column,
    is_finite_vector,
    map_slices,
    deduplicate_by_id,
    materialize_and_cleanup,
)
from innkeep.operators.joins import lookup_join
from innkeep.sources.scratch import materialize

# Target average number of vectors per bucket. Determines the number of hash bits per table.
BUCKET_ROWS = 256
# Number of vector components multiplied per batch when computing exact cosine similarities.
_BLOCK_COMPONENTS = 1 << 20
_BLOCK_PAIR_KEYS = ["table", "bucket", "low", "high"]


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-3,
    confidence: float = 5.0,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 768,
) -> DataFrame:
    """Group vectors by linking pairs whose cosine similarity is at least `threshold`.

    Returns one row per vector with its id, `n_links` (the number of directly linked vectors),
    `component_id` (the smallest id in its connected component) and `kept` (whether its id equals
    `component_id`). There are no false positives. A pair exactly at the threshold shares no bucket
    with probability about `miss_rate`, and more similar pairs are missed far less often. A pair is
    pruned if its estimated similarity is `confidence` standard errors below the threshold.

    Identical vectors are always linked. Null vectors, zero vectors and vectors with a null or
    non-finite component are never linked. Shorter vectors are zero-padded. Rows with a null id are
    dropped, the rest are deduplicated by id, and other columns are ignored. Empty input produces an
    empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and miss_rate between 0 and 1"
        )
    input_df = vectors.select(
        column(vector_column).cast("array<double>").alias("vector"),
        column(id_column).cast("bigint").alias("id"),
    )

    def build_groups() -> DataFrame:
        deduplicated = deduplicate_by_id(input_df, "id")
        is_valid = is_finite_vector(F.col("vector")) & F.exists(
            "vector", lambda x: x != 0
        )
        fingerprint = F.when(
            is_valid, F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
        )
        members = deduplicated.select(
            "id", fingerprint.alias("fingerprint"), F.size("vector").alias("n")
        )
        members = materialize(members)
        representatives = materialize(select_representatives(members, "n"))
        count, dimensions = representatives.agg(F.count("*"), F.max("n")).first()
        lsh_index = _LshIndex(
            count, dimensions or 1, threshold, miss_rate, confidence, seed
        )

        codes = map_slices(
            deduplicated.filter(is_valid),
            lsh_index.encode,
            "id bigint, codes array<bigint>, factors array<float>, buckets array<bigint>",
            size=_BLOCK_COMPONENTS // 8,
        )
        codes = materialize(codes.join(representatives.select("id", "copies"), "id"))
        candidates = (
            _assign_block_pairs(codes, block_rows)
            .groupBy(*_BLOCK_PAIR_KEYS)
            .applyInArrow(
                lambda block_pair: lsh_index.suspects(block_pair),
                "table int, bucket bigint, low int, high int, id bigint, copies bigint, "
                "place bigint, partners binary",
            )
        )
        edge_summaries = (
            materialize(candidates)
            .join(deduplicated, "id")
            .groupBy(*_BLOCK_PAIR_KEYS)
            .applyInArrow(
                lambda block_pair: _verify_candidates(block_pair, threshold),
                EDGE_SUMMARY_SCHEMA,
            )
        )
        return label_components(members, representatives, edge_summaries).select(
            "id", "n_links", "component_id"
        )

    groups = materialize_and_cleanup(vectors.sparkSession, build_groups).withColumn(
        "kept", F.expr("id = component_id")
    )
    return groups.withColumnRenamed("id", id_column)


class _LshIndex:
    """The random rotations and LSH table bit masks for a single run."""

    def __init__(
        self,
        count: int,
        dimensions: int,
        threshold: float,
        miss_rate: float,
        confidence: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self.threshold = threshold
        self.confidence = confidence
        self.first = Quantizer(dimensions, rng)
        self.second = Quantizer(dimensions, rng)
        hash_bits = max(math.ceil(math.log2(max(count, 1) / BUCKET_ROWS)), 1)
        bit_match_prob = 1 - math.acos(threshold) / math.pi
        # All tables sample bits from the same code, so size them for a below-average match rate.
        collision_prob = (
            bit_match_prob - 0.25 / math.sqrt(self.first.bits)
        ) ** hash_bits
        num_tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        sampled_bits = [
            rng.permutation(self.first.bits) < hash_bits for _ in range(num_tables)
        ]
        self.masks = np.packbits(sampled_bits, axis=1).view(np.int64)

    def encode(self, vectors: pa.Array, ids: pa.Array) -> list[pa.Array]:
        matrix = _rescale_vectors(to_padded_matrix(vectors, self.first.dimensions))
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        codes, factors = zip(
            self.first.encode(unit_vectors), self.second.encode(unit_vectors)
        )
        buckets = self._buckets(codes[0], len(self.masks))
        outputs = [
            np.hstack(codes),
            np.column_stack(factors).astype(np.float32),
            buckets,
        ]
        row_offsets = np.arange(len(ids) + 1)
        return [
            ids,
            *(
                to_list_array(output.ravel(), row_offsets * output.shape[1])
                for output in outputs
            ),
        ]

    def suspects(self, block_pair: pa.Table) -> pa.Table:
        """Return the rows in candidate pairs, each with a bitmap of its candidate matches.

        To avoid duplicates, a pair is emitted only by the first hash table in which it collides.
        """
        table_index, low, high = (
            block_pair[name][0].as_py() for name in ("table", "low", "high")
        )
        blocks = np.asarray(block_pair["block"])
        factors = to_padded_matrix(block_pair["factors"])
        first_codes, second_codes = np.hsplit(to_padded_matrix(block_pair["codes"]), 2)
        low_rows = np.flatnonzero(blocks == low)
        high_rows = np.flatnonzero(blocks == high)
        estimates = (
            self.first.decode(first_codes[low_rows], factors[low_rows, 0])
            @ self.second.decode(second_codes[high_rows], factors[high_rows, 1]).T
        )
        rows, columns = np.nonzero(
            estimates >= self._lowest_estimate(*factors.min(axis=0))
        )
        left = low_rows[rows]
        right = high_rows[columns]
        ids = np.asarray(block_pair["id"])
        lower_bounds = self._lowest_estimate(factors[left, 0], factors[right, 1])
        is_candidate = (estimates[rows, columns] >= lower_bounds) & (
            (low != high) | (ids[left] < ids[right])
        )
        candidate_rows, (left, right) = np.unique(
            [left[is_candidate], right[is_candidate]], return_inverse=True
        )
        for earlier_buckets in self._buckets(
            first_codes[candidate_rows], table_index
        ).T:
            no_collision = earlier_buckets[left] != earlier_buckets[right]
            left = left[no_collision]
            right = right[no_collision]

        remaining, (left, right) = np.unique([left, right], return_inverse=True)
        adjacency = np.zeros((len(remaining), len(remaining)), bool)
        adjacency[left, right] = True
        bitmaps = pa.array(map(bytes, np.packbits(adjacency, axis=1)), pa.binary())
        candidates = block_pair.select([*_BLOCK_PAIR_KEYS, "id", "copies"]).take(
            candidate_rows[remaining]
        )
        positions = pa.array(np.arange(len(remaining)))
        return candidates.append_column("place", positions).append_column(
            "partners", bitmaps
        )

    def _lowest_estimate(
        self, left_factors: np.ndarray, right_factors: np.ndarray
    ) -> np.ndarray:
        """Return the estimate's lower bound at the threshold, given random and rounding error."""
        std_error = self.first.deviation(left_factors, right_factors, self.threshold)
        return self.threshold - self.confidence * std_error - 1e-4

    def _buckets(self, codes: np.ndarray, num_tables: int) -> np.ndarray:
        """Return the bucket of each code (rows) in the first `num_tables` tables (columns)."""
        buckets = np.zeros((len(codes), num_tables), np.int64)
        for words, masks in zip(codes.T, self.masks[:num_tables].T):
            buckets = splitmix64(buckets + (words[:, None] & masks)).view(np.int64)
        return buckets


def _assign_block_pairs(codes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each code to its bucket in every table, once per block pair that includes it."""
    entries = codes.select("*", F.posexplode("buckets").alias("table", "bucket")).drop(
        "buckets"
    )
    required_blocks = F.ceil(F.count("*") / block_rows).cast("int")
    oversized_buckets = (
        entries.groupBy("table", "bucket")
        .agg(required_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        lookup_join(entries, materialize(oversized_buckets), ["table", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), num_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    candidates = candidates.sort_by("place")
    bitmaps = np.frombuffer(b"".join(candidates["partners"].to_pylist()), np.uint8)
    left, right = np.nonzero(
        np.unpackbits(bitmaps.reshape(len(candidates), -1), axis=1)
    )
    vectors = _rescale_vectors(to_padded_matrix(candidates["vector"]))
    dot_products = np.empty(len(left))
    batch_size = max(_BLOCK_COMPONENTS // vectors.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    norms = np.linalg.norm(vectors, axis=1)
    is_match = dot_products / (norms[left] * norms[right]) >= threshold
    return summarize_edges(candidates, left[is_match], right[is_match])


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squaring cannot overflow. Preserves cosine similarity."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)

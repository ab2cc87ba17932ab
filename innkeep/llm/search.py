"""Exact top-k inner-product search, using dual-tree search on each pair of query and data blocks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.arrays import find, to_padded_matrix
from innkeep.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from innkeep.llm.rows import column, is_finite_vector, deduplicate_by_id
from innkeep.operators.skew import get_shuffle_partitions
from innkeep.sources.scratch import materialize

# The inner product of two vectors with squared norms below this limit fits in a 64-bit integer.
MAX_SQUARED_LENGTH = 9e18


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    scale: float = 256,
    exclude_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, the id and `score`.

    Each component `x` is quantized to `floor(scale * x)`, so scores are exact integers. Ties go to
    the smaller id, and a query with fewer than `k` candidates gets fewer rows. `exclude_own` skips
    the data row with the query's id. Each task holds about `block_rows` rows from each side.

    Vectors that are null, contain a null or non-finite component, or could overflow a 64-bit score
    are excluded. Shorter vectors are zero-padded. Rows with a null id are dropped, duplicate ids
    count once, and other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, data_df = (
        _quantize_vectors(df, scale, id_column, vector_column) for df in (queries, data)
    )
    num_query_blocks = max(math.ceil(query_df.count() / block_rows), 1)
    num_data_blocks = max(math.ceil(data_df.count() / block_rows), 1)

    def assign_blocks(
        df: DataFrame, block_col: str, num_blocks: int, other_col: str, num_other: int
    ) -> DataFrame:
        return df.select(
            "*",
            F.lit(block_col == "query_block").alias("asks"),
            F.pmod(F.xxhash64("id"), num_blocks).cast("int").alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_other - 1))).alias(other_col),
        )

    block_pairs = assign_blocks(
        query_df, "query_block", num_query_blocks, "data_block", num_data_blocks
    ).unionByName(
        assign_blocks(
            data_df, "data_block", num_data_blocks, "query_block", num_query_blocks
        )
    )
    # Block pairs are compute-heavy for their size, so AQE must not coalesce their partitions.
    candidates = (
        block_pairs.repartition(
            get_shuffle_partitions(data.sparkSession), "query_block", "data_block"
        )
        .groupBy("query_block", "data_block")
        .applyInArrow(
            lambda pair: _search_block_pair(pair, k, exclude_own),
            "query_id bigint, id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _quantize_vectors(
    df: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    squared_norm = (
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x) * scale**2
    )
    is_valid = is_finite_vector(F.col("vector")) & (squared_norm < MAX_SQUARED_LENGTH)
    quantized = F.transform("vector", lambda x: F.floor(x * scale))
    return materialize(
        deduplicate_by_id(vectors_df, "id")
        .filter(is_valid)
        .select("id", quantized.alias("vector"))
    )


def _search_block_pair(pair: pa.Table, k: int, exclude_own: bool) -> pa.Table:
    pair = pair.sort_by("id")
    ids = np.asarray(pair["id"])
    is_query = np.asarray(pair["asks"])
    points = to_padded_matrix(pair["vector"])
    if is_query.all() or not is_query.any():
        return pa.table(dict.fromkeys(["query_id", "id", "score"], ids[:0]))
    query_ids = ids[is_query]
    data_ids = ids[~is_query]
    positions, in_data = find(data_ids, query_ids)
    excluded_indices = np.where(in_data & exclude_own, positions, -1)
    search = DualTreeSearch(
        CoverTree(points[is_query]), CoverTree(points[~is_query]), excluded_indices, k
    )
    search.run()
    has_match = search.scores != NO_SCORE
    return pa.table(
        {
            "query_id": np.repeat(query_ids, has_match.sum(axis=1)),
            "id": data_ids[search.matches[has_match]],
            "score": search.scores[has_match],
        }
    )

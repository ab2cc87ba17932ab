"""Skew-tolerant equi-joins, for cases where one key (e.g. an agency account) has a third of the rows.

A side is broadcast only after its size has been checked. Otherwise, hot keys are detected by
sampling and salted. Adaptive query execution can also split a skewed join, but not when one side
is already partitioned, which is the case for every aggregated or pre-joined lookup table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.frames import union_all
from innkeep.operators.skew import (
    HotKeys,
    array_literal,
    find_hot_keys,
    find_hot_keys_by_column,
    is_small,
    is_tiny,
    key_hash,
    materialize_if_large,
)
from innkeep.sources.scratch import materialize

# Maximum number of entry id ranges used to filter the history scan for a batch.
NUM_ID_RANGES = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one row per join key.

    `how` is inner, left, left_semi or left_anti. When chaining lookups, pass the original input as
    `like` so that size checks and key sampling run on it instead of on the intermediate joins. It
    must contain every key in `df`. `drop_copies` allows identical rows to be deduplicated, since
    salting cannot spread them across partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    like = df if like is None else like
    return _lookup_join(
        df, lookup_df, keys, how, like, lambda: find_hot_keys(like, keys), drop_copies
    )


def lookup_join_many(
    df: DataFrame, lookups: Mapping[str, DataFrame], like: DataFrame | None = None
) -> DataFrame:
    """Left-join several lookup tables, keyed by join column, sampling the input only once."""
    like = df if like is None else like
    get_hot_keys = cache(lambda: find_hot_keys_by_column(like, list(lookups)))
    for key, lookup_df in lookups.items():
        df = _lookup_join(
            df, lookup_df, [key], "left", like, lambda key=key: get_hot_keys()[key]
        )
    return df


def with_exists_flag(
    df: DataFrame, keys_df: DataFrame, flag_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Add a boolean `flag_col`: whether the row's key exists in `keys_df`, which must be distinct."""
    joined_df = lookup_join(
        df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, like=like
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def split(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that match the distinct `keys_df` and rows that do not.

    Both results are cheap to re-read. If `keys_df` is small, the unmatched rows are neither
    shuffled nor written. Otherwise they are shuffled and materialized once.
    """
    if is_small(keys_df):
        matched_df = lookup_join(df, keys_df, keys_df.columns, "left_semi")
        return materialize_if_large(matched_df), lookup_join(
            df, keys_df, keys_df.columns, "left_anti"
        )
    flagged_df = materialize(with_exists_flag(df, keys_df, "_named"))
    matched_df, unmatched_df = (
        flagged_df.filter(cond).drop("_named") for cond in ("_named", "NOT _named")
    )
    return materialize(matched_df), unmatched_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the rows matching `keys_df` if worthwhile; otherwise return it unchanged.

    This avoids shuffling an entire large table to process a small batch.
    """
    if is_small(df) or not is_tiny(keys_df):
        return df
    return materialize(_filter_by_keys(df, keys_df))


def filter_unseen_entries(
    entries_df: DataFrame, seen_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return the entries whose `entry_id` does not appear in any of `seen_dfs`.

    Only the id ranges that contain the entries are scanned, so most of a long history is skipped
    even when the batch includes a late-arriving entry.
    """
    if not seen_dfs:
        return entries_df
    entries_df = materialize_if_large(entries_df)
    seen_ids = union_all(df.select("entry_id") for df in seen_dfs)
    if not is_small(seen_ids):
        entry_id = F.col("entry_id")
        bounds = [F.min("entry_id"), F.max("entry_id")]
        min_id, max_id = entries_df.agg(*bounds).first()
        bucket = F.width_bucket(
            entry_id, F.lit(min_id), F.lit(max_id), NUM_ID_RANGES - 1
        )
        ranges = entries_df.groupBy(bucket).agg(*bounds).collect()
        seen_ids = seen_ids.filter(
            reduce(or_, (entry_id.between(*row[1:]) for row in ranges), F.lit(False))
        )
    return lookup_join(entries_df, seen_ids, "entry_id", "left_anti")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on either side."""
    if is_small(left) and is_small(right):
        return left.join(right, list(keys))
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    left, right, left_salts = _salt_hot_keys(left, right, keys, left_hot_keys, "_salt")
    right, left, right_salts = _salt_hot_keys(
        right, left, keys, right_hot_keys, "_other_salt"
    )
    return left.join(right, [*keys, *left_salts, *right_salts]).drop(
        *left_salts, *right_salts
    )


def _lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    like: DataFrame,
    get_hot_keys: Callable[[], HotKeys],
    drop_copies: bool = False,
) -> DataFrame:
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if is_small(like):
        return df.join(
            F.broadcast(_filter_by_keys(lookup_df, like.select(*keys))), keys, how
        )
    hot_keys = get_hot_keys()
    df = df.distinct() if hot_keys and drop_copies else df
    df, lookup_df, salt_cols = _salt_hot_keys(df, lookup_df, keys, hot_keys, "_salt")
    return df.join(lookup_df, [*keys, *salt_cols], how).drop(*salt_cols)


def _salt_hot_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in `df` and replicate the matching rows in `other_df`.

    Returns both DataFrames and the salt columns to add to the join keys. Each key gets one salt
    per occurrence in the sample, so replication is bounded by the sample size. The salt is a
    deterministic hash of the row, so a retried task sends each row to the same partition.
    """
    if not hot_keys:
        return df, other_df, []
    num_salts_by_key = F.map_from_arrays(
        array_literal(list(hot_keys), "array<bigint>"),
        array_literal([len(samples) for samples in hot_keys.values()], "array<int>"),
    )
    hashed_key = key_hash(keys)
    num_salts = F.when(
        hashed_key.isin(list(hot_keys)), num_salts_by_key[hashed_key]
    ).otherwise(1)
    # Exclude string, array and map columns from the hash so that unused ones can still be pruned.
    hash_cols = (
        name for name, dtype in df.dtypes if not re.search("string|array<|map<", dtype)
    )
    salted_df = df.withColumn(
        salt_col, F.pmod(F.hash(hashed_key, *hash_cols), num_salts)
    )
    return (
        salted_df,
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [salt_col],
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` by a small set of keys, using a broadcast semi-join to avoid shuffling it."""
    return df.join(F.broadcast(keys_df.distinct()), keys_df.columns, "left_semi")

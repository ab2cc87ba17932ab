"""Compute each row's connected component and degree from the edges found by individual tasks.

Exact duplicates are searched only once, through a representative. A task that finds edges between
representatives emits one row per representative, never one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.components import connected_components
from innkeep.operators.joins import lookup_join
from innkeep.sources.scratch import materialize

EDGE_SUMMARY_SCHEMA = "id bigint, n_links bigint, root bigint"


def select_representatives(members_df: DataFrame, *shared_cols: str) -> DataFrame:
    """Return the minimum `id`, the number of `copies` and `shared_cols` for each `fingerprint`."""
    grouped = members_df.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", *shared_cols
    )
    return grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))


def summarize_edges(nodes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce edges between row indices of `nodes` to each node's degree and component root."""
    ids = np.asarray(nodes["id"])
    copies = np.asarray(nodes["copies"])
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    degrees = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    np.add.at(degrees, src, copies[dst])
    while (root[left] != root[right]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    return pa.table({"id": ids, "n_links": degrees, "root": ids[root]}).filter(
        degrees > 0
    )


def label_components(
    members_df: DataFrame, representatives_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id`, the minimum id in the connected component, to each member.

    For `n_links` to be correct, each edge between two representatives must be counted in exactly
    one edge summary in `summaries_df`. Exact duplicates are linked to each other; a member with a
    null fingerprint forms a singleton component.
    """
    summaries_df = materialize(summaries_df)
    components_df = connected_components(
        summaries_df.selectExpr("id AS a", "root AS b")
    )
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("reached"))
    labels_df = lookup_join(components_df, min_ids_df, "component").selectExpr(
        "node AS id", "reached"
    )
    degrees_df = summaries_df.groupBy("id").agg(F.sum("n_links").alias("outside"))
    groups_df = (
        representatives_df.join(degrees_df, "id", "left")
        .join(labels_df, "id", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(outside, 0) AS n_links",
            "coalesce(reached, id) AS component_id",
        )
    )
    return lookup_join(members_df, groups_df, "fingerprint").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )

"""Find groups of accounts linked by a shared attribute, such as a device.

Connected components are found by alternating the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a chain
of any length converges in a logarithmic number of iterations. Each step is a ``min`` aggregation and a
lookup join, so a high-degree node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from riskflow.operators.joins import lookup_join
from riskflow.workspace import materialize, materialized


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("target").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if that neighbour is smaller than the target."""
    next_hop_df = _min_neighbours(edges_df).withColumnRenamed("node", "target")
    return lookup_join(edges_df, next_hop_df, ["target"]).select(
        "node", coalesce("least", "target").alias("target")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target, and connect its other targets to that minimum."""
    source_node = when(col("target") == col("least"), col("node")).otherwise(
        col("target")
    )
    return lookup_join(edges_df, _min_neighbours(edges_df), ["node"]).select(
        source_node.alias("node"), col("least").alias("target")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of 1."""
    endpoints_df = edges_df.select(
        posexplode(array("target", "node")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.filter((col("points") == 1) & (col("degree") > 1)).isEmpty()


def component_roots(links_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node in its component. Roots themselves are omitted."""
    pairs_df = links_df.filter(col(src_col) != col(dst_col))
    directed_df = pairs_df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("target"),
    )
    edges_df = materialize(directed_df.distinct())
    while not _is_star_forest(edges_df):
        with materialized(_large_star(edges_df)) as large_star_df:
            edges_df = materialize(_small_star(large_star_df).distinct())
    return edges_df.withColumnRenamed("target", "root")


def find_connected_groups(df: DataFrame, member_col: str, shared_col: str) -> DataFrame:
    """Return one row per non-null member with its ``group_id`` (the minimum member) and the group's sizes.

    ``group_members`` counts the group's members and ``group_shared`` counts their distinct shared values.
    """
    pairs_df = materialize(
        df.dropna(subset=[member_col]).select(member_col, shared_col).distinct()
    )
    non_null_df = pairs_df.dropna(subset=[shared_col])
    # Link members to each shared value's minimum member (its anchor): one edge each instead of all pairs.
    anchors_df = materialize(
        non_null_df.groupBy(shared_col).agg(F.min(member_col).alias("anchor"))
    )
    roots_df = component_roots(
        lookup_join(non_null_df, anchors_df, [shared_col]), member_col, "anchor"
    )

    anchor_counts_df = anchors_df.groupBy(col("anchor").alias(member_col)).agg(
        count("*").alias("anchored")
    )
    members_df = materialize(
        pairs_df.select(member_col)
        .distinct()
        .join(roots_df.withColumnRenamed("node", member_col), member_col, "left")
        .join(anchor_counts_df, member_col, "left")
        .select(member_col, coalesce("root", member_col).alias("group_id"), "anchored")
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_members"),
        coalesce(F.sum("anchored"), lit(0)).alias("group_shared"),
    )
    return lookup_join(members_df.drop("anchored"), group_sizes_df, ["group_id"])

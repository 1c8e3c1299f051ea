"""Exact top-k by score per group, pruning rows that cannot qualify before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from riskflow.operators.joins import lookup_join
from riskflow.sources.schemas import SCORE
from riskflow.workspace import materialize

BUCKETS_PER_RANK = 4


def top_k_by_score(
    predictions: DataFrame, group_by: Sequence[str], key: str, k: int
) -> DataFrame:
    """Return the ``k`` highest-scoring keys per group with their ``risk_rank``, breaking ties by ascending key.

    Each key is ranked once, by its maximum score. Even with many ties, Spark applies the rank limit
    within each task before the shuffle, so no group is sorted in full.
    """
    group_cols = list(group_by) or ["_all"]
    scores = (
        predictions.dropna(subset=[key, SCORE])
        .withColumn("_all", lit(0))
        .select(*group_cols, key, SCORE)
    )
    with_bounds = lookup_join(
        scores,
        _top_k_lower_bounds(scores, group_cols, key, k),
        group_cols,
        null_is_key=True,
    )
    candidates = with_bounds.filter(
        col("_entry").isNull() | (col(SCORE) >= col("_entry"))
    )
    max_scores = candidates.groupBy(*group_cols, key).agg(F.max(SCORE).alias(SCORE))
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(desc(SCORE), key))
    return max_scores.select(*group_by, rank.alias("risk_rank"), key, SCORE).filter(
        col("risk_rank") <= k
    )


def _top_k_lower_bounds(
    scores: DataFrame, group_cols: Sequence[str], key: str, k: int
) -> DataFrame:
    """Return a lower bound, ``_entry``, on the score of each group's k-th key. Groups with too few keys are omitted.

    Keys are hashed into buckets, so the maximum scores of different buckets belong to distinct keys.
    """
    bucket = pmod(xxhash64(key), lit(max(1, BUCKETS_PER_RANK * k)))
    maxima = scores.groupBy(*group_cols, bucket).agg(F.max(SCORE).alias("_entry"))
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(desc("_entry")))
    return materialize(
        maxima.withColumn("_place", rank)
        .filter(col("_place") == k)
        .select(*group_cols, "_entry")
    )

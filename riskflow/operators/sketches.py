"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from riskflow.functions.draws import DEFAULT_SEED
from riskflow.operators.joins import lookup_join
from riskflow.workspace import materialize


def approx_distinct(column: str, precision_bits: int = 14) -> Column:
    """Return a HyperLogLog distinct-count aggregate; 14 precision bits give a standard error below 1%."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, precision_bits))


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    group_by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Return each group's ``value_count`` and quantiles, accurate in rank to ``rank_error`` times the group size.

    Every estimate is a value that occurs in the group. Also supports streaming DataFrames.
    """
    estimates = percentile_approx(
        column, list(probabilities.values()), math.ceil(2 / rank_error)
    )
    aggregated = df.groupBy(*group_by).agg(
        count(column).alias("value_count"), estimates.alias("_estimates")
    )
    return aggregated.select(
        *group_by,
        "value_count",
        *(
            get("_estimates", index).alias(name)
            for index, name in enumerate(probabilities)
        ),
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a DataFrame of counters.

    The sketch never underestimates. With probability ``confidence`` it overestimates by at most
    ``relative_error`` times the number of values counted.
    """

    relative_error: float
    confidence: float
    seed: int = DEFAULT_SEED

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.relative_error)

    @property
    def depth(self) -> int:
        return math.ceil(-math.log1p(-self.confidence))

    def _cells(self, column: str) -> list[Column]:
        return [
            pmod(xxhash64(lit(self.seed + level), column), lit(self.width))
            + level * self.width
            for level in range(self.depth)
        ]

    def build(self, df: DataFrame, column: str) -> DataFrame:
        """Build the counters: at most width * depth rows of ``cell`` and ``hits``. Merge sketches by summing hits."""
        cells = df.dropna(subset=[column]).select(
            explode(array(*self._cells(column))).alias("cell")
        )
        return materialize(cells.groupBy("cell").agg(count("*").alias("hits")))

    def estimate(
        self, counters: DataFrame, values: DataFrame, column: str
    ) -> DataFrame:
        """Add each value's ``estimated_count``, the minimum of its counters."""
        hit_cols = [f"_hits_{level}" for level in range(self.depth)]
        result = values
        for cell, hit_col in zip(self._cells(column), hit_cols):
            result = lookup_join(
                result.withColumn("cell", cell),
                counters.withColumnRenamed("hits", hit_col),
                ["cell"],
            )
        min_count = array_min(
            array(*(coalesce(hit_col, lit(0)) for hit_col in hit_cols))
        )
        return result.select(*values.columns, min_count.alias("estimated_count"))

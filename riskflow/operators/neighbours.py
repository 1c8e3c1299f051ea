"""Exact k-nearest-neighbour search over points with one continuous and a few discrete coordinates.

Points with the same discrete coordinates form a *line*, sorted by the continuous coordinate. On any
line, only the k points on either side of a position can be among its k nearest. A point's own line
gives an upper bound on the search radius, and lines outside that radius are pruned. Denser data
leaves fewer lines to search, so the work is linear in the number of points.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from riskflow.functions.arithmetic import sample_stddev
from riskflow.operators.joins import as_of_join
from riskflow.operators.ordered import with_trailing_window
from riskflow.workspace import materialize

DEFAULT_MAX_LINES = 10_000


def _squared_distance(
    left: Column, right: Column, scales: Mapping[str, float]
) -> Column:
    return sum(
        (
            ((left[name] - right[name]) / scale) ** 2
            for name, scale in scales.items()
            if scale
        ),
        lit(0.0),
    )


def nearest_neighbours(
    points_df: DataFrame,
    continuous: str,
    discrete: Sequence[str],
    k: int,
    max_lines: int = DEFAULT_MAX_LINES,
) -> DataFrame:
    """Return each distinct ``point`` with a ``neighbours`` array of its ``k`` nearest other points.

    Distance is Euclidean, with each coordinate scaled by its sample standard deviation and constant
    coordinates ignored. Discrete coordinates must be integers with a small range, such as an hour;
    more than ``max_lines`` combinations raise ``ValueError``. ``points_df`` is read more than once,
    so it should be materialized.
    """
    columns = [continuous, *discrete]
    stats = points_df.agg(
        *(struct(sample_stddev(name), F.min(name), F.max(name)) for name in columns)
    ).first()
    scales = {name: col_stats[0] for name, col_stats in zip(columns, stats)}
    ranges = {
        name: (col_stats[1] or 0, col_stats[2] or 0)
        for name, col_stats in zip(discrete, stats[1:])
    }
    if math.prod(upper - lower + 1 for lower, upper in ranges.values()) > max_lines:
        raise ValueError(
            f"the discrete coordinates {list(discrete)} span more than {max_lines} combinations"
        )

    def build_segment_columns(window: WindowSpec) -> dict[str, Column]:
        """Collect the 2k + 1 points ending at each row, used as candidates for positions from the middle point on."""
        return {
            "_stretch": collect_list(continuous).over(window.rowsBetween(-2 * k, 0)),
            "_middle": lag(continuous, k, -math.inf).over(window),
        }

    segments_df = with_trailing_window(
        points_df.select(*columns), discrete, [continuous], 2 * k, build_segment_columns
    )
    segments_df = materialize(segments_df.withColumnRenamed(continuous, "_end"))
    point = col("point")

    def find_nearest_on_lines(queries_df: DataFrame) -> DataFrame:
        matched_df = as_of_join(
            queries_df,
            segments_df,
            discrete,
            point[continuous],
            col("_middle"),
            ["_end", "_stretch"],
        )
        others = array_remove(
            transform("_stretch", lambda x: struct(x.alias(continuous), *discrete)),
            point,
        )
        distances = transform(
            others,
            lambda other: struct(
                _squared_distance(point, other, scales).alias("distance"),
                other.alias("at"),
            ),
        )
        return matched_df.select(
            "point", F.slice(sort_array(distances), 1, k).alias("_nearest")
        )

    same_line_df = materialize(
        find_nearest_on_lines(
            points_df.select(struct(*columns).alias("point"), *discrete)
        )
    )
    squared_radius = coalesce(get("_nearest", k - 1)["distance"], lit(math.inf))
    probes_df = same_line_df.select("point", squared_radius.alias("_radius"))
    for num_axes, (name, (lower, upper)) in enumerate(ranges.items(), start=1):
        axis_scales = {axis: scales[axis] for axis in discrete[:num_axes]}
        probes_df = probes_df.withColumn(
            name, explode(sequence(lit(lower), lit(upper)))
        )
        probes_df = probes_df.filter(
            _squared_distance(point, struct(*axis_scales), axis_scales)
            <= col("_radius")
        )
    other_line_probes_df = probes_df.filter(
        struct(*discrete) != point.dropFields(continuous)
    ).drop("_radius")
    # A point has at most k candidates from each of at most max_lines lines.
    candidates = sort_array(flatten(collect_list("_nearest")))
    return (
        same_line_df.unionByName(find_nearest_on_lines(other_line_probes_df))
        .groupBy("point")
        .agg(F.slice(candidates, 1, k)["at"].alias("neighbours"))
    )

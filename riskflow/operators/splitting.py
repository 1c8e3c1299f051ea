"""Deterministic splits and samples. Results do not depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, get, least, lit, when

from riskflow.functions.arithmetic import ceil_div, count_true, floor_div
from riskflow.functions.draws import (
    DEFAULT_SEED,
    portable_uniform_hash,
    seeded_uniform_hash,
    weighted_choice,
)
from riskflow.operators.joins import lookup_join
from riskflow.operators.ordered import with_row_number
from riskflow.operators.reshape import with_copy_numbers
from riskflow.workspace import materialize

RANDOM_BUCKETS = 1024


def hash_split(
    df: DataFrame, key: str, weights: Mapping[str, float], salt: str
) -> DataFrame:
    """Assign ``split_name`` from a salted hash of the key. Null keys are hashed as empty strings."""
    return df.withColumn(
        "split_name",
        weighted_choice(portable_uniform_hash(coalesce(key, lit("")), salt), weights),
    )


def random_split(
    df: DataFrame, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``split_name`` with the given probabilities in a single pass. Duplicate rows get the same split."""
    return df.withColumn(
        "split_name", weighted_choice(seeded_uniform_hash(df.columns, seed), weights)
    )


def filter_split(df: DataFrame, name: str) -> DataFrame:
    """Return the rows with the given ``split_name``."""
    return df.filter(col("split_name") == name)


def fraction_of_count(
    size: Column,
    fraction: float,
    round_with: Callable[[Column, int], Column] = floor_div,
) -> Column:
    """Multiply a count by a decimal fraction using exact integer arithmetic."""
    ratio = Fraction(str(fraction))
    return round_with(size * ratio.numerator, ratio.denominator)


def _with_random_buckets(df: DataFrame, seed: int, is_distinct: bool) -> DataFrame:
    first_copy_no = lit(1).cast("bigint")
    numbered = (
        df.withColumn("_copy_no", first_copy_no)
        if is_distinct
        else with_copy_numbers(df, "_copy_no")
    )
    hashed = numbered.select(
        *df.columns, seeded_uniform_hash(numbered.columns, seed).alias("_draw")
    )
    return hashed.withColumn("_bucket", floor(col("_draw") * RANDOM_BUCKETS))


def _bucket_sizes(bucketed: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Compute each bucket's ``_size``, its row offset within the stratum (``_before``) and ``stratum_rows``."""
    stratum_window = Window.partitionBy(*strata)
    return materialize(
        bucketed.groupBy(*strata, "_bucket")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(stratum_window.orderBy("_bucket")) - col("_size"),
        )
        .withColumn("stratum_rows", F.sum("_size").over(stratum_window))
    )


def deal(
    df: DataFrame,
    strata: Sequence[str],
    get_boundaries: Callable[[Column], Sequence[Column]],
    seed: int = DEFAULT_SEED,
    is_distinct: bool = False,
) -> DataFrame:
    """Randomly split each stratum into parts with exact row counts.

    ``get_boundaries`` maps a stratum's size to ascending cumulative row counts. Each row gets its
    ``stratum_rows`` and its ``part``, the number of boundaries that precede it.

    ``df`` is evaluated once, and duplicate rows get independent random values. Rows are bucketed by
    that value, and bucket sizes alone determine the part for buckets that do not span a boundary. Only
    rows in the few remaining buckets are sorted.

    For a stored table with no duplicates, ``is_distinct`` gives the same result without shuffling or copying it.
    """
    if not strata:
        raise ValueError(
            "name at least one column to stratify by; a constant one will do"
        )

    def get_part_index(position: Column) -> Column:
        return count_true(
            col("_before") + position > boundary
            for boundary in get_boundaries(col("stratum_rows"))
        )

    bucketed = _with_random_buckets(df, seed, is_distinct)
    bucket_sizes = _bucket_sizes(bucketed, strata)
    keys = [*strata, "_bucket"]
    first_part = get_part_index(lit(1))
    last_part = get_part_index(col("_size"))
    joined = lookup_join(
        bucketed,
        bucket_sizes.withColumn("part", when(first_part == last_part, first_part)),
        keys,
        null_is_key=True,
    )
    unassigned = materialize(joined.filter(col("part").isNull()))
    ranked = with_row_number(unassigned, keys, ["_draw", *df.columns], "_place")
    assigned = ranked.withColumn("part", get_part_index(col("_place"))).drop("_place")
    return (
        joined.dropna(subset=["part"])
        .unionByName(assigned)
        .select(*df.columns, "stratum_rows", "part")
    )


def stratified_split(
    df: DataFrame,
    strata: Sequence[str],
    held_out: Mapping[str, float],
    default_split: str = "train",
    round_with: Callable[[Column, int], Column] = floor_div,
    seed: int = DEFAULT_SEED,
    is_distinct: bool = False,
) -> DataFrame:
    """Assign ``split_name`` with exact ``held_out`` fractions per stratum; other rows get ``default_split``.

    See ``deal`` for ``is_distinct``.
    """

    def get_boundaries(size: Column) -> list[Column]:
        return list(
            accumulate(
                fraction_of_count(size, fraction, round_with)
                for fraction in held_out.values()
            )
        )

    split_name = get(lit([*held_out, default_split]), "part")
    return deal(df, strata, get_boundaries, seed, is_distinct).select(
        *df.columns, split_name.alias("split_name")
    )


def stratified_folds(
    df: DataFrame, strata: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a 1-based ``fold`` evenly within each stratum. Remainder rows go to the lowest-numbered folds."""

    def get_boundaries(size: Column) -> list[Column]:
        return [
            floor_div(size, num_folds) * fold + least(size % num_folds, lit(fold))
            for fold in range(1, num_folds)
        ]

    return deal(df, strata, get_boundaries, seed).select(
        *df.columns, (col("part") + 1).alias("fold")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fraction of each stratum, rounded up, and add an inverse-probability ``sample_weight``."""
    stratum_size = col("stratum_rows")
    assigned = deal(
        df, strata, lambda size: [fraction_of_count(size, fraction, ceil_div)], seed
    )
    weight = stratum_size / fraction_of_count(stratum_size, fraction, ceil_div)
    return assigned.filter(col("part") == 0).select(
        *df.columns, weight.alias("sample_weight")
    )

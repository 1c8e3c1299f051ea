"""Unsupervised outlier scoring based on the rarity of value combinations.

Each row maps to one cell of a joint histogram. The cell's likelihood interpolates between its
leave-one-out frequency and the product of its marginal frequencies. Both rare values and rare
combinations of common values therefore score high, while sparse histograms back off to the
marginals instead of treating every row as an outlier.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    struct,
)

from riskflow.operators.joins import lookup_join
from riskflow.operators.running import RunningSum, with_running_aggregates
from riskflow.workspace import materialize


def with_outlier_scores(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Add outlier scores over the named discrete dimensions, treating null as its own category.

    ``outlier_score`` is the cell's negative log-likelihood (natural log). ``tail_share`` is the
    fraction of rows that score at least as high. ``rarest_dimension`` is the dimension in which the
    row's value has the lowest marginal frequency, as a hint for manual review.
    """
    keys = {name: f"_in_{name}" for name in dimensions}
    binned = df.withColumns({keys[name]: value for name, value in dimensions.items()})
    histogram = materialize(binned.groupBy(*keys.values()).count())
    total, num_cells = histogram.agg(
        coalesce(F.sum("count"), lit(1)), count("*")
    ).first()

    shares, with_marginals = {}, histogram
    for name, key in keys.items():
        marginal = histogram.groupBy(key).agg(
            (F.sum("count") / total).alias(f"_share_{name}")
        )
        with_marginals = lookup_join(with_marginals, marginal, [key], null_is_key=True)
        shares[name] = col(f"_share_{name}")
    marginal_product = exp(sum(ln(share) for share in shares.values()))
    # Witten-Bell smoothing: the weight of the independence estimate grows with the number of non-empty cells.
    likelihood = (col("count") - 1 + num_cells * marginal_product) / (
        total - 1 + num_cells
    )
    named_shares = (
        struct(share.alias("share"), lit(name).alias("name"))
        for name, share in shares.items()
    )
    rarest = array_min(array(*named_shares))
    scored = materialize(
        with_marginals.select(
            *histogram.columns,
            (-ln(likelihood)).alias("outlier_score"),
            rarest["name"].alias("rarest_dimension"),
            lit(0).alias("_all"),
        )
    )
    ranked = with_running_aggregates(
        scored, ["_all"], -col("outlier_score"), {"_at_least": RunningSum(col("count"))}
    )
    score_lookup = ranked.select(
        *keys.values(),
        "outlier_score",
        (col("_at_least") / total).alias("tail_share"),
        "rarest_dimension",
    )
    return lookup_join(
        binned, score_lookup, list(keys.values()), null_is_key=True
    ).drop(*keys.values())

"""Feature selection by correlation with the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sqrt

from riskflow.functions.arithmetic import correlation, ratio
from riskflow.operators.encoding import category_counts
from riskflow.operators.reshape import stack_records, top_rows
from riskflow.sources.schemas import LABEL

# Rank correlations at this many decimals so floating-point noise cannot reorder ties.
_TIE_DECIMALS = 9


def top_correlated_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int,
    label_col: str = LABEL,
) -> DataFrame:
    """Return the top ``k`` numeric columns and one-hot indicators by absolute correlation with a 0/1 label.

    An indicator's correlation (the phi coefficient) is computed from four counts, without one-hot encoding.
    """
    total, positives = (
        float(value or 0) for value in df.agg(count("*"), F.sum(label_col)).first()
    )
    frequency = col("frequency").cast("double")
    category_positives = col("hits")
    denominator = sqrt(
        frequency * (total - frequency) * (positives * (total - positives))
    )
    indicator_corrs = category_counts(
        df, categorical_cols, F.sum(label_col).alias("hits")
    ).select(
        concat("column_name", lit("="), "category").alias("feature_name"),
        ratio(category_positives * total - frequency * positives, denominator).alias(
            "correlation"
        ),
    )
    numeric_corrs = df.select(
        stack_records(
            "feature_name",
            {
                name: {"correlation": correlation(name, label_col)}
                for name in numeric_cols
            },
        )
    )
    candidates = numeric_corrs.unionByName(indicator_corrs).dropna(
        subset=["correlation"]
    )
    order_by = [
        F.round(F.abs("correlation"), _TIE_DECIMALS).desc(),
        col("feature_name"),
    ]
    return top_rows(candidates, order_by, k, "feature_rank").select(
        "feature_name", "feature_rank", "correlation"
    )

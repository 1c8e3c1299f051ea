"""Missing value handling, deduplication and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    struct,
    when,
)

from riskflow.functions.money import from_cents, to_cents
from riskflow.operators.joins import lookup_join
from riskflow.operators.quantiles import exact_median, exact_quantiles
from riskflow.sources.schemas import AMOUNT, LABEL
from riskflow.workspace import materialize

MISSING_CATEGORY = "missing"


def is_labelled(label_col: str = LABEL) -> Column:
    """Return whether the label is known: 1 for fraud or 0 for non-fraud."""
    return col(label_col).isin(0, 1)


def first_missing_column(df: DataFrame, required_cols: Sequence[str]) -> Column:
    """Return the name of the first required column that is null or an empty string, or null if there is none."""
    dtypes = dict(df.dtypes)
    values = {
        name: nullif(col(name), lit("")) if dtypes[name] == "string" else col(name)
        for name in required_cols
    }
    return coalesce(*(when(value.isNull(), name) for name, value in values.items()))


def split_incomplete(
    df: DataFrame, required_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that have every required value and incomplete rows with a rejection ``reason``."""
    missing_col = first_missing_column(df, required_cols)
    incomplete_df = df.filter(missing_col.isNotNull()).withColumn(
        "reason", concat(lit("missing "), missing_col)
    )
    return df.filter(missing_col.isNull()), incomplete_df


def fill_categories(
    df: DataFrame, columns: Sequence[str], value: str = MISSING_CATEGORY
) -> DataFrame:
    """Replace nulls with a constant. Empty strings are left unchanged."""
    return df.fillna(value, subset=list(columns))


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column's exact median. An all-null column stays null."""
    return df.withColumns(
        {name: coalesce(name, lit(exact_median(df, name))) for name in columns}
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, then by the remaining columns, with nulls lowest.

    This is an aggregation, so each task reduces its rows for a hot key to one row before
    the shuffle. ``extra_aggregates`` are additional aliased aggregates over each key's rows.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*sort_cols)).alias("_winner"), *extra_aggregates
    )
    columns = (
        name if name in keys else col("_winner")[name].alias(name)
        for name in df.columns
    )
    return aggregated_df.select(*columns, *aggregated_df.columns[len(keys) + 1 :])


def deduplicate_deliveries(
    df: DataFrame, arrival_col: str = "ingested_at"
) -> DataFrame:
    """Return one row per distinct record, with its earliest arrival time and its number of ``deliveries``."""
    record_cols = [name for name in df.columns if name != arrival_col]
    return df.groupBy(*record_cols).agg(
        F.min(arrival_col).alias(f"first_{arrival_col}"), count("*").alias("deliveries")
    )


def with_outlier_side(
    df: DataFrame,
    amount_col: str = AMOUNT,
    by: Sequence[str] = (),
    whisker: float = 1.5,
) -> DataFrame:
    """Add the quartiles ``q1`` and ``q3`` of each group's amounts, and flag outliers in ``side``.

    ``side`` is 'low' or 'high' for an amount more than ``whisker`` interquartile ranges below ``q1`` or
    above ``q3``, and null otherwise. Amounts are compared in cents to keep the comparison exact.
    """
    quartiles_df = exact_quantiles(
        df, to_cents(amount_col), {"q1": 0.25, "q3": 0.75}, by
    )
    if by:
        enriched_df = lookup_join(df, materialize(quartiles_df), by)
    else:
        quartiles = quartiles_df.first().asDict()
        enriched_df = df.withColumns(
            {name: lit(value).cast("double") for name, value in quartiles.items()}
        )
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * whisker
    side = when(to_cents(amount_col) < q1 - margin, "low").when(
        to_cents(amount_col) > q3 + margin, "high"
    )
    return enriched_df.withColumns(
        {"q1": from_cents(q1), "q3": from_cents(q3), "side": side}
    )

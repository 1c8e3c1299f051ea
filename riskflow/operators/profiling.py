"""Exact data profiling: distributions, summary statistics, cardinalities and arrival rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    get,
    greatest,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from riskflow.functions.arithmetic import correlation, sample_stddev
from riskflow.functions.money import from_cents, total_cents
from riskflow.functions.times import HOUR, to_micros, micros_between, period_number
from riskflow.operators.quantiles import QUARTILES, exact_quantiles
from riskflow.operators.reshape import stack_records, top_rows
from riskflow.sources.schemas import AMOUNT, TIME


def preview(df: DataFrame, timestamp_col: str, count: int = 5) -> DataFrame:
    """Return the latest rows, numbered in ``row_no``. Ties sort by all columns descending, for determinism.

    The timestamp column is scanned first to find a cutoff, so predicate pushdown can skip older
    data when the full rows are read.
    """
    latest = (
        df.select(unix_micros(timestamp_col).alias("_at"))
        .dropna()
        .orderBy(desc("_at"))
        .take(count)
    )
    if len(latest) == count > 0:
        df = df.filter(col(timestamp_col) >= timestamp_micros(lit(latest[-1]["_at"])))
    order_by = [desc(name) for name in (timestamp_col, *df.columns)]
    return top_rows(df, order_by, count, "row_no").select("row_no", *df.columns)


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return each value's ``row_count`` and its ``share`` of the non-null rows."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    non_null_count = when(col(column).isNotNull(), col("row_count"))
    return counts.withColumn(
        "share",
        try_divide(non_null_count, counts.select(F.sum(non_null_count)).scalar()),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column: count, mean, sample standard deviation, min, max and exact quartiles."""
    numeric_cols = {name: col(name).cast("double") for name in columns}
    statistics = {
        name: {
            "value_count": F.count(value),
            "mean_value": avg(value),
            "std_value": sample_stddev(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
        for name, value in numeric_cols.items()
    }
    values = df.select(
        stack_records(
            "column_name",
            {name: {"value": value} for name, value in numeric_cols.items()},
        )
    )
    quartiles = exact_quantiles(values, col("value"), QUARTILES, ["column_name"])
    return (
        df.select(stack_records("column_name", statistics))
        .join(quartiles, "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and exact non-null, null, empty-string and distinct counts.

    All columns are profiled in one scan. Values are unpivoted into one slot column per data type,
    which avoids casting them and keeps the shuffled rows narrow.
    """
    types = dict(df.dtypes)
    slots = {
        dtype: f"_slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(["string", *types.values()]))
    }
    records = {
        position: {
            slot: col(name) if dtype == types[name] else lit(None).cast(dtype)
            for dtype, slot in slots.items()
        }
        for position, name in enumerate(types)
    }
    value_counts = (
        df.select(stack_records("id", records)).groupBy("id", *slots.values()).count()
    )
    is_not_null = greatest(
        lit(False), *(col(slot).isNotNull() for slot in slots.values())
    )
    totals = value_counts.groupBy("id").agg(
        F.sum(when(is_not_null, col("count"))).alias("non_null_count"),
        F.sum(when(~is_not_null, col("count"))).alias("null_count"),
        F.sum(when(col(slots["string"]) == "", col("count"))).alias("empty_count"),
        count_if(is_not_null).alias("distinct_count"),
    )
    position = col("id").cast("int")
    schema_df = df.sparkSession.range(len(types), numPartitions=1).select(
        "id",
        get(lit(list(types)), position).alias("column_name"),
        get(lit(list(types.values())), position).alias("data_type"),
    )
    return schema_df.join(totals, "id", "left").drop("id").fillna(0)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of every ordered column pair, excluding rows missing any of ``columns``."""
    pairs = {
        f"{col_a} {col_b}": {
            "variable_a": lit(col_a),
            "variable_b": lit(col_b),
            "correlation": correlation(col_a, col_b),
            "row_count": F.count("*"),
        }
        for col_a in columns
        for col_b in columns
    }
    return (
        df.dropna(subset=list(columns))
        .select(stack_records("_pair", pairs))
        .drop("_pair")
    )


def arrivals_per_hour(df: DataFrame, late_threshold: timedelta = HOUR) -> DataFrame:
    """Return the row count, late row count and total amount per ingestion hour, filling empty hours with zeros."""
    hour = period_number("ingested_at", HOUR)
    min_hour, max_hour = df.agg(F.min(hour), F.max(hour)).first()
    all_hours = (
        df.sparkSession.range(0)
        if min_hour is None
        else df.sparkSession.range(min_hour, max_hour + 1)
    )
    hourly_totals = df.groupBy(hour.alias("id")).agg(
        F.count("*").alias("row_count"),
        count_if(micros_between(TIME, "ingested_at") > to_micros(late_threshold)).alias(
            "late_rows"
        ),
        from_cents(total_cents(AMOUNT)).alias("amount_sum"),
    )
    return (
        all_hours.join(hourly_totals, "id", "left")
        .select(
            timestamp_micros(col("id") * to_micros(HOUR)).alias("hour_start"),
            *hourly_totals.columns[1:],
        )
        .fillna(0)
    )

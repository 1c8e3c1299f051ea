"""Production model monitoring: quality over time, score drift and feature drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    greatest,
    least,
    lit,
    ln,
    try_divide,
    when,
)

from riskflow.concurrency import run_concurrently
from riskflow.functions.arithmetic import count_true
from riskflow.functions.times import HOUR, period_start, utc_date
from riskflow.operators.confusion import (
    OUTCOMES,
    class_metrics,
    count_outcomes,
    is_alert,
    filter_scored_and_labelled,
)
from riskflow.operators.quantiles import equal_count_edges
from riskflow.operators.reshape import create_report_df, stack_records
from riskflow.sources.schemas import LABEL, SCORE

PSI_BINS = 10
MIN_BIN_SHARE = 0.0001
HOURLY_COUNTS = ("logged_rows", "unscored_rows", "alerts", *OUTCOMES)


def psi_term(current_share: Column, baseline_share: Column) -> Column:
    """Return one bin's contribution to the population stability index (PSI).

    Shares are floored at ``MIN_BIN_SHARE`` to handle empty bins.
    """
    current, baseline = (
        greatest(share, lit(MIN_BIN_SHARE)) for share in (current_share, baseline_share)
    )
    return (current - baseline) * ln(current / baseline)


def _score_bin(bins: int) -> Column:
    """Return the zero-based index of the score's equal-width bin. A score of 1 falls in the last bin."""
    return least(floor(col(SCORE) * bins), lit(bins - 1)).cast("int")


def daily_counts(log_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate scored rows per group and UTC ``score_date``: count, alert rate, outcomes and ``bin_rows``."""
    score_bin = _score_bin(PSI_BINS)
    return (
        log_df.dropna(subset=[SCORE])
        .groupBy(*group_cols, utc_date("scored_at").alias("score_date"))
        .agg(
            F.count("*").alias("scored_rows"),
            avg(is_alert().cast("int")).alias("alert_rate"),
            *count_outcomes(is_alert()),
            array(*(count_if(score_bin == index) for index in range(PSI_BINS))).alias(
                "bin_rows"
            ),
        )
    )


def daily_quality(
    counts_df: DataFrame, group_cols: Sequence[str], baseline_days: int = 7
) -> DataFrame:
    """Add classification metrics and ``score_psi`` to the result of ``daily_counts``.

    Each day's scores are compared with those of the group's first ``baseline_days`` calendar days.
    """
    group_window = Window.partitionBy(*group_cols)
    scored_rows = col("scored_rows")
    with_age_df = counts_df.withColumn(
        "_age", datediff("score_date", F.min("score_date").over(group_window))
    )

    def sum_baseline(count: Column) -> Column:
        return F.sum(when(col("_age") < baseline_days, count)).over(group_window)

    bin_counts = (col("bin_rows")[index] for index in range(PSI_BINS))
    psi = sum(
        psi_term(count / scored_rows, sum_baseline(count) / sum_baseline(scored_rows))
        for count in bin_counts
    )
    return with_age_df.withColumns({**class_metrics(), "score_psi": psi}).drop("_age")


def calibration(
    predictions_df: DataFrame, group_cols: Sequence[str], bins: int = PSI_BINS
) -> DataFrame:
    """Compare the mean score with the observed ``fraud_rate`` per group and non-empty ``score_bin``."""
    grouped = filter_scored_and_labelled(predictions_df).groupBy(
        *group_cols, _score_bin(bins).alias("score_bin")
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
        avg(SCORE).alias("mean_probability"),
        avg(LABEL).alias("fraud_rate"),
    )


def hourly_counts(log_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``HOURLY_COUNTS`` per group and ``window_start``. Counts are additive across loads."""
    return log_df.groupBy(
        *group_cols, period_start("scored_at", HOUR).alias("window_start")
    ).agg(
        F.count("*").alias("logged_rows"),
        count_if(col(SCORE).isNull()).alias("unscored_rows"),
        count_if(is_alert()).alias("alerts"),
        *count_outcomes(is_alert()),
    )


def drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    continuous: Sequence[str],
    discrete: Sequence[str],
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between the baseline and current data.

    Continuous features are binned at the baseline's deciles, discrete ones by value. Nulls get their own bin.
    """
    edge_tasks = (
        partial(equal_count_edges, baseline_df, name, PSI_BINS) for name in continuous
    )
    spark = baseline_df.sparkSession
    baseline_rows, current_rows, *bin_edges = run_concurrently(
        spark, baseline_df.count, current_df.count, *edge_tasks
    )
    bins = {name: col(name) for name in discrete}
    for name, edges in zip(continuous, bin_edges):
        bins[name] = when(
            col(name).isNotNull(), count_true(col(name) > edge for edge in edges)
        )

    def bin_features(df: DataFrame, is_current: bool) -> DataFrame:
        stacked = stack_records(
            "feature_name",
            {name: {"bin": value.cast("string")} for name, value in bins.items()},
        )
        return df.select(stacked, lit(is_current).alias("is_current"))

    term = psi_term(
        try_divide(count_if("is_current"), lit(current_rows)),
        try_divide(count_if(~col("is_current")), lit(baseline_rows)),
    )
    psi_df = (
        bin_features(baseline_df, False)
        .unionByName(bin_features(current_df, True))
        .groupBy("feature_name", "bin")
        .agg(when(lit(min(baseline_rows, current_rows) > 0), term).alias("term"))
        .groupBy("feature_name")
        .agg(F.count("*").alias("bin_count"), F.sum("term").alias("psi"))
    )
    features_df = create_report_df(
        spark,
        [
            {
                "feature_name": name,
                "baseline_rows": baseline_rows,
                "current_rows": current_rows,
            }
            for name in bins
        ],
        "feature_name string, baseline_rows bigint, current_rows bigint",
    )
    return features_df.join(psi_df, "feature_name", "left").select(
        "feature_name",
        coalesce("bin_count", lit(0)).alias("bin_count"),
        "baseline_rows",
        "current_rows",
        "psi",
    )

"""Behavioural features derived from user, merchant and device history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskflow.concurrency import map_concurrently
from riskflow.functions.times import DAY, HOUR, WEEK, calendar_columns, utc_date
from riskflow.operators.behaviour import (
    with_amount_ratios,
    with_cumulative_distinct_count,
    with_known_fraud_rate,
    with_previous_gap,
    with_prior_activity,
    with_prior_uses,
    with_rolling_average,
    with_user_history,
    with_velocity,
)
from riskflow.operators.joins import lookup_join
from riskflow.operators.linking import find_connected_groups
from riskflow.operators.skew import find_hot_key_rows
from riskflow.operators.summaries import (
    TOTALS_MERGE_FUNCTIONS,
    amount_avg,
    amount_sum,
    amount_totals,
    daily_summary,
    entity_summary,
    pair_frequency,
    trailing_daily_totals,
)
from riskflow.plans.periods import LOAD_STARTS, split_into_loads
from riskflow.sources.arrivals import new_arrival_days
from riskflow.sources.files import (
    write_and_reload,
    write_and_reload_by_date,
    read_transactions,
    read_parquet_or_empty,
    overwrite_partitions,
    with_partition_date,
)
from riskflow.sources.schemas import AMOUNT, DATE, LABEL, TIME
from riskflow.workspace import job_folder, materialize, materialized

_ENTITIES = ("user", "merchant")
_USER_PAYMENT_COLUMNS = ("transaction_id", "user_id", TIME, AMOUNT)


def feature_table_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of calendar, velocity and interaction features for each transaction.

    Features are point-in-time correct: they use only strictly earlier transactions, so later ones never change existing rows.
    """
    required_cols = ["user_id", "merchant_id", TIME, AMOUNT]
    transactions = read_transactions(
        spark, data_dir, "transaction_id", *required_cols, LABEL
    ).dropna(subset=required_cols)
    calendar_cols = calendar_columns("tx_hour", "tx_dayofweek", "tx_month")
    hot_key_rows = find_hot_key_rows(
        transactions.select(*required_cols), ["user_id", "merchant_id"]
    )
    user_features = with_user_history(transactions, source=hot_key_rows["user_id"])
    enriched = with_velocity(
        user_features,
        "merchant_id",
        {"24h": DAY},
        include_now=False,
        prefix="merchant_",
        source=hot_key_rows["merchant_id"],
    )
    features = enriched.withColumns(calendar_cols).select(
        *transactions.columns,
        *calendar_cols,
        "user_count_24h",
        "user_sum_24h",
        "merchant_count_24h",
        "merchant_sum_24h",
        "amount_ratio",
        "merchant_share",
    )
    return write_and_reload_by_date(
        features, f"{job_folder(spark, output_dir)}/features"
    ).drop(DATE)


def rolling_user_average(
    spark: SparkSession, data_dir: str, preceding: int = 30
) -> DataFrame:
    """Compute each user's rolling average amount over the current transaction and the ``preceding`` ones."""
    transactions = read_transactions(spark, data_dir, *_USER_PAYMENT_COLUMNS)
    return with_rolling_average(
        transactions, "user_id", preceding, tie_breakers=["transaction_id", AMOUNT]
    )


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each user's transactions over the trailing hour, day and week, as of each transaction."""
    transactions = read_transactions(spark, data_dir, *_USER_PAYMENT_COLUMNS)
    return with_velocity(transactions, "user_id", {"1h": HOUR, "24h": DAY, "7d": WEEK})


def merchant_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each merchant's transactions over the trailing hour and day. Exact even for hot keys."""
    transactions = read_transactions(
        spark, data_dir, "transaction_id", "merchant_id", TIME, AMOUNT
    )
    return with_velocity(transactions, "merchant_id", {"1h": HOUR, "24h": DAY})


def user_prior_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user activity in the week before each transaction: count, sum, distinct merchants and max amount."""
    transactions = read_transactions(
        spark, data_dir, *_USER_PAYMENT_COLUMNS, "merchant_id"
    )
    features = with_prior_activity(transactions, "user_id", "merchant_id", WEEK)
    return features.drop("merchant_id").withColumnRenamed(
        "prior_distinct", "prior_merchants"
    )


def amount_to_user_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's ratio to the user's overall mean and to the mean of their prior transactions."""
    return with_amount_ratios(
        read_transactions(spark, data_dir, *_USER_PAYMENT_COLUMNS), "user_id"
    )


def prior_use_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's prior uses of each transaction's merchant, device and country to detect first-time use."""
    item_cols = {
        "prior_at_merchant": "merchant_id",
        "prior_on_device": "device_id",
        "prior_in_country": "location_country",
    }
    transactions = read_transactions(
        spark, data_dir, "transaction_id", "user_id", TIME, *item_cols.values()
    )
    return with_prior_uses(transactions, "user_id", item_cols)


def previous_transaction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the user's previous transaction and flag whether the country changed."""
    transactions = read_transactions(
        spark, data_dir, "transaction_id", "user_id", TIME, "location_country"
    )
    change_flags = {"country_changed": "location_country"}
    return with_previous_gap(
        transactions,
        "user_id",
        change_flags,
        tie_breakers=["transaction_id", "location_country"],
    )


def shared_device_and_ip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users seen on each device and IP address, as of each transaction."""
    transactions = read_transactions(
        spark, data_dir, "transaction_id", TIME, "device_id", "ip_address", "user_id"
    )
    keys = {"users_on_device": "device_id", "users_on_ip": "ip_address"}
    return with_cumulative_distinct_count(transactions, "user_id", keys).drop("user_id")


def merchant_known_fraud_rate(
    spark: SparkSession, data_dir: str, label_delay_days: int = 7
) -> DataFrame:
    """Add the merchant's fraud rate as of each transaction, using only transactions past the label delay."""
    transactions = read_transactions(
        spark, data_dir, "transaction_id", "merchant_id", TIME, LABEL
    )
    return with_known_fraud_rate(
        transactions, "merchant_id", label_delay_days * DAY
    ).drop(LABEL)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked directly or transitively by shared devices."""
    components = find_connected_groups(
        read_transactions(spark, data_dir), "user_id", "device_id"
    )
    return components.withColumnsRenamed(
        {"group_members": "group_users", "group_shared": "group_devices"}
    )


def user_merchant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user-merchant pair's transaction count and its share of the user's transactions."""
    return pair_frequency(
        read_transactions(spark, data_dir), "user_id", "merchant_id", total="user_count"
    )


def user_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a summary table with one row per user, aggregated over their full history."""
    summary = entity_summary(read_transactions(spark, data_dir), "user_id")
    return write_and_reload(summary, f"{job_folder(spark, output_dir)}/user_summary")


def refresh_merchant_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[date] = LOAD_STARTS,
) -> DataFrame:
    """Incrementally refresh the daily merchant summary, counting late-arriving rows under their event date.

    Partial aggregates are partitioned by ingestion date. Partitions with new rows since the last run
    are overwritten, so no row is double-counted regardless of run and batch boundaries.
    """
    job_dir = job_folder(spark, output_dir)
    keys = ["merchant_id", DATE]
    merge_aggs = [
        merge_fn(name).alias(name) for name, merge_fn in TOTALS_MERGE_FUNCTIONS.items()
    ]
    with new_arrival_days(spark, data_dir, f"{job_dir}/consumed") as ingestion_dates:
        transactions = with_partition_date(read_transactions(spark, data_dir)).dropna(
            subset=keys
        )
        for batch in split_into_loads(transactions, ingestion_dates, load_starts):
            with materialized(
                amount_totals(
                    batch, [*keys, utc_date("ingested_at").alias("load_date")]
                )
            ) as batch_totals:
                overwrite_partitions(
                    batch_totals, f"{job_dir}/contributions", "load_date"
                )
                is_affected_date = col(DATE).isin(
                    [row[0] for row in batch_totals.select(DATE).distinct().collect()]
                )
            partial_totals = read_parquet_or_empty(
                spark, f"{job_dir}/contributions", batch_totals.schema
            ).filter(is_affected_date)
            overwrite_partitions(
                partial_totals.groupBy(*keys).agg(*merge_aggs),
                f"{job_dir}/merchant_daily",
                DATE,
            )
    summary = read_parquet_or_empty(
        spark, f"{job_dir}/merchant_daily", amount_totals(transactions, keys).schema
    )
    return summary.select(*keys, "tx_count", amount_sum(), amount_avg(), "amount_max")


def join_entity_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its user's and merchant's all-time transaction count and mean amount."""
    transactions = read_transactions(
        spark, data_dir, "transaction_id", "user_id", "merchant_id", TIME, AMOUNT
    )

    def summarize(entity: str) -> DataFrame:
        count = col("tx_count").alias(f"{entity}_tx_count")
        mean = amount_avg().alias(f"{entity}_avg_amount")
        return materialize(
            amount_totals(transactions, [f"{entity}_id"]).select(
                f"{entity}_id", count, mean
            )
        )

    user_stats, merchant_stats = map_concurrently(spark, summarize, _ENTITIES)
    return lookup_join(
        lookup_join(transactions, user_stats, ["user_id"]),
        merchant_stats,
        ["merchant_id"],
        source=transactions,
    )


def join_prior_week_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Write daily user and merchant summaries, and join totals for the ``days`` days before each transaction date."""
    job_dir = job_folder(spark, output_dir)
    transactions = read_transactions(spark, data_dir)

    def build_trailing_totals(entity: str) -> DataFrame:
        daily_totals = write_and_reload(
            daily_summary(transactions, f"{entity}_id"), f"{job_dir}/{entity}_daily"
        )
        return trailing_daily_totals(
            daily_totals, f"{entity}_id", days, prefix=f"{entity}_"
        )

    user_totals, merchant_totals = map_concurrently(
        spark, build_trailing_totals, _ENTITIES
    )
    base_df = with_partition_date(
        transactions.select("transaction_id", "user_id", "merchant_id", TIME)
    )
    return lookup_join(
        lookup_join(base_df, user_totals, ["user_id", DATE]),
        merchant_totals,
        ["merchant_id", DATE],
        source=base_df,
    ).drop(DATE)

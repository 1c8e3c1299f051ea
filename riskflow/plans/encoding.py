"""Feature encoding and scaling jobs that convert transaction columns into model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unwrap_udt

from riskflow.concurrency import run_concurrently
from riskflow.functions.times import calendar_columns
from riskflow.models.preprocessing import FEATURES, fit_preprocessing
from riskflow.operators.encoding import (
    DEFAULT_HASH_WIDTH,
    category_index,
    hash_collisions,
    hash_features,
    min_max_scale,
    standardize,
)
from riskflow.plans.periods import CUTOFF, split_by_date
from riskflow.sources.files import write_and_reload, read_transactions
from riskflow.sources.schemas import AMOUNT, CATEGORIES, LABEL, TIME
from riskflow.workspace import job_folder

ID_COLUMNS = ("user_id", "merchant_id", "device_id", "ip_address")
_NUMERIC_COLUMNS = {"amount": AMOUNT, "hour": "tx_hour", "dayofweek": "tx_dayofweek"}


def preprocess_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the standard preprocessing pipeline, and write the transactions as feature vectors."""
    job_dir = job_folder(spark, output_dir)
    transactions = read_transactions(spark, data_dir).dropna(subset=[TIME, AMOUNT])
    pipeline_model = fit_preprocessing(transactions)
    encoded = pipeline_model.transform(transactions).select(
        "transaction_id",
        TIME,
        AMOUNT,
        LABEL,
        "tx_hour",
        "tx_dayofweek",
        col("location_country_index").cast("int").alias("country_index"),
        col("device_type_index").cast("int").alias("device_index"),
        vector_to_array(col(FEATURES)).alias(FEATURES),
    )
    processed, _ = run_concurrently(
        spark,
        lambda: write_and_reload(encoded, f"{job_dir}/processed"),
        lambda: pipeline_model.write().overwrite().save(f"{job_dir}/preprocessing"),
    )
    return processed


def apply_saved_preprocessing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Fit and save the pipeline on transactions before ``cutoff``, then reload it to encode the later ones."""
    model_path = f"{job_folder(spark, output_dir)}/preprocessing"
    transactions = read_transactions(
        spark,
        data_dir,
        "transaction_id",
        TIME,
        AMOUNT,
        "location_country",
        "device_type",
    )
    train_df, holdout_df = split_by_date(transactions.dropna(subset=[AMOUNT]), cutoff)
    fit_preprocessing(train_df).write().overwrite().save(model_path)
    encoded = PipelineModel.load(model_path).transform(holdout_df)
    return encoded.select(
        *holdout_df.columns, vector_to_array(col(FEATURES)).alias(FEATURES)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC hour, weekday, day, month, quarter and weekend flag of each transaction."""
    return read_transactions(spark, data_dir, "transaction_id", TIME).withColumns(
        calendar_columns()
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label-encoding dictionary of each categorical column, most frequent value first."""
    return category_index(read_transactions(spark, data_dir), CATEGORIES)


def _numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = read_transactions(spark, data_dir, "transaction_id", TIME, AMOUNT)
    return transactions.withColumns(calendar_columns("tx_hour", "tx_dayofweek"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize amount, hour and weekday to zero mean and unit variance."""
    columns = {f"{name}_z": column for name, column in _NUMERIC_COLUMNS.items()}
    return standardize(_numeric_features(spark, data_dir), columns).drop(
        "tx_hour", "tx_dayofweek"
    )


def min_max_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale amount, hour and weekday to the range 0 to 1."""
    columns = {f"{name}_scaled": column for name, column in _NUMERIC_COLUMNS.items()}
    return min_max_scale(_numeric_features(spark, data_dir), columns).drop(
        "tx_hour", "tx_dayofweek"
    )


def hash_id_features(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_HASH_WIDTH
) -> DataFrame:
    """Hash the high-cardinality IDs into a fixed-width sparse vector, without building a vocabulary."""
    ids = read_transactions(spark, data_dir, "transaction_id", *ID_COLUMNS)
    vector = unwrap_udt("hashed")
    return hash_features(ids, ID_COLUMNS, "hashed", width).select(
        *ids.columns,
        vector["indices"].alias("slots"),
        vector["values"].alias("slot_values"),
    )


def hash_collision_report(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (2**10, 2**14, 2**18)
) -> DataFrame:
    """Count ID hash collisions at several vector widths to help choose a width for each column."""
    return hash_collisions(read_transactions(spark, data_dir), ID_COLUMNS, widths)

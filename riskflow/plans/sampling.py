"""Splitting, sampling and rebalancing payments for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskflow.functions.draws import (
    DEFAULT_SEED,
    portable_uniform_hash,
    weighted_choice,
)
from riskflow.functions.times import calendar_columns
from riskflow.operators.cleaning import is_labelled
from riskflow.operators.rebalancing import (
    oversample,
    generate_smote_samples,
    undersample,
    with_class_weights,
)
from riskflow.operators.splitting import (
    hash_split,
    random_split,
    stratified_sample,
    stratified_split,
)
from riskflow.sources.files import write_and_reload, read_transactions
from riskflow.sources.schemas import AMOUNT, LABEL, TIME
from riskflow.workspace import job_folder

GROUP_SHARES = {"a": 0.3, "b": 0.42, "c": 0.28}
HELD_OUT_SHARES = {"test": 0.2, "validation": 0.2}
NEGATIVES_PER_POSITIVE = 10


def _read_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(
        spark, data_dir, "transaction_id", TIME, AMOUNT, LABEL
    ).filter(is_labelled())


def user_hash_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split payments 80/20 by a portable hash of the user ID, so that other systems can reproduce the split."""
    payments = read_transactions(
        spark, data_dir, "transaction_id", "user_id", TIME, LABEL
    )
    return hash_split(payments, "user_id", {"train": 0.8, "test": 0.2}, salt=f":{seed}")


def random_train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split payments into training and test sets (80/20 by default) in a single pass.

    Unchanged redeliveries stay in the same split to prevent train/test leakage.
    """
    payments = read_transactions(
        spark, data_dir, "transaction_id", "user_id", TIME, AMOUNT, LABEL
    )
    return random_split(
        payments, {"train": 1 - test_fraction, "test": test_fraction}, seed
    )


def stratified_three_way_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write training, validation and test sets (60/20/20), stratified by the fraud label."""
    split_df = stratified_split(
        _read_labelled_payments(spark, data_dir), [LABEL], HELD_OUT_SHARES, seed=seed
    )
    return write_and_reload(
        split_df,
        f"{job_folder(spark, output_dir)}/splits",
        ["split_name"],
        rebalance=False,
    )


def assign_groups_and_audit_flag(
    spark: SparkSession, data_dir: str, audit_fraction: float = 0.005
) -> DataFrame:
    """Hash each transaction ID to assign it to a weighted group and flag a small fraction for audit."""
    key = col("transaction_id")
    transaction_ids = (
        read_transactions(spark, data_dir, "transaction_id").dropna().distinct()
    )
    return transaction_ids.select(
        key,
        weighted_choice(portable_uniform_hash(key, ":group"), GROUP_SHARES).alias(
            "group_name"
        ),
        (portable_uniform_hash(key, ":audit") < audit_fraction).alias("audit_flag"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a class weight to each labelled payment to compensate for class imbalance."""
    return with_class_weights(_read_labelled_payments(spark, data_dir))


def undersample_majority(
    spark: SparkSession,
    data_dir: str,
    negatives_per_positive: int = NEGATIVES_PER_POSITIVE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all fraud rows and randomly sample ``negatives_per_positive`` non-fraud rows for each."""
    return undersample(
        _read_labelled_payments(spark, data_dir), negatives_per_positive, seed=seed
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    negatives_per_positive: int = NEGATIVES_PER_POSITIVE,
) -> DataFrame:
    """Replicate fraud rows until there is about one per ``negatives_per_positive`` non-fraud rows."""
    return oversample(_read_labelled_payments(spark, data_dir), negatives_per_positive)


def synthesize_minority(
    spark: SparkSession,
    data_dir: str,
    samples_per_point: int = 2,
    num_neighbours: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic fraud samples with SMOTE, interpolating between neighbours in amount, hour and day of week."""
    hour, dayofweek = calendar_columns("tx_hour", "tx_dayofweek").values()
    fraud_df = read_transactions(spark, data_dir).filter(col(LABEL) == 1)
    examples = fraud_df.select(
        col(AMOUNT).alias("amount"), hour.alias("hour"), dayofweek.alias("dayofweek")
    )
    base_columns, neighbour_columns, synthetic_columns = (
        [
            col(struct_name)[name].alias(f"{struct_name}_{name}")
            for name in examples.columns
        ]
        for struct_name in ("base", "neighbour", "new")
    )
    synthetic_df = generate_smote_samples(
        examples,
        "amount",
        ["hour", "dayofweek"],
        samples_per_point,
        num_neighbours,
        seed,
    )
    return synthetic_df.select(
        *base_columns, "copy_no", *neighbour_columns, "gap", *synthetic_columns
    )


def representative_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a sample of payments stratified by label and country, with inverse-probability weights."""
    payments = read_transactions(
        spark, data_dir, "transaction_id", TIME, AMOUNT, LABEL, "location_country"
    )
    return stratified_sample(payments, [LABEL, "location_country"], fraction, seed)

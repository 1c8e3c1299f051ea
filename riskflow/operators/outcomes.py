"""Point-in-time labels: verdicts arrive days after a payment and may be overturned."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from riskflow.functions.arithmetic import indicator
from riskflow.functions.times import to_micros
from riskflow.operators.cleaning import is_labelled, deduplicate_by_key
from riskflow.operators.frames import (
    TimeFrame,
    FrameMax,
    FrameSum,
    with_frame_aggregates,
)
from riskflow.sources.schemas import LABEL


def filter_valid_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return verdicts with a non-empty transaction id and a label of 0 or 1."""
    return verdicts.filter((col("transaction_id") != "") & is_labelled())


def snapshot_as_of(
    payments: DataFrame, verdicts: DataFrame, as_of: Column
) -> DataFrame:
    """Return each payment's latest record ingested strictly before ``as_of``, with the label known at that time.

    Adds ``known_label`` and ``label_known_at``, which are null if there is no verdict yet. The original
    label column is dropped because it leaks future information. Payments without an id are excluded.
    Ties between verdicts with the same timestamp go to the highest verdict id.
    """
    ingested_payments = payments.drop(LABEL).filter(
        (col("ingested_at") < as_of) & (col("transaction_id") != "")
    )
    known_verdicts = (
        filter_valid_verdicts(verdicts)
        .filter(col("known_at") < as_of)
        .drop("verdict_source")
    )
    labels = deduplicate_by_key(
        known_verdicts, ["transaction_id"], ["known_at", "verdict_id"]
    ).select(
        "transaction_id",
        col(LABEL).alias("known_label"),
        col("known_at").alias("label_known_at"),
    )
    return deduplicate_by_key(
        ingested_payments, ["transaction_id"], ["ingested_at"]
    ).join(labels, "transaction_id", "left")


def with_outcomes(
    predictions: DataFrame, verdicts: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``outcome`` and ``outcome_known_at`` from the latest verdict within ``tolerance`` of ``scored_at``.

    ``overturned`` flags conflicting verdicts in that window. Predictions and verdicts are merged into
    one timeline per payment, which avoids a many-to-many join when an id is duplicated on both sides.
    """
    frame = TimeFrame(2 * tolerance)
    verdict_label = col("_verdict")[LABEL]
    events = filter_valid_verdicts(verdicts).select(
        "transaction_id",
        col("known_at").alias("_until"),
        struct("known_at", "verdict_id", LABEL).alias("_verdict"),
    )
    measures = {
        "_latest": FrameMax(col("_verdict"), frame),
        "_cleared": FrameSum(indicator(verdict_label == 0), frame),
        "_confirmed": FrameSum(indicator(verdict_label == 1), frame),
    }
    with_cutoff = predictions.withColumn(
        "_until", timestamp_micros(unix_micros("scored_at") + to_micros(tolerance))
    )
    return with_frame_aggregates(
        with_cutoff, "transaction_id", "_until", measures, events
    ).select(
        *predictions.columns,
        col("_latest")[LABEL].alias("outcome"),
        col("_latest")["known_at"].alias("outcome_known_at"),
        coalesce(least("_cleared", "_confirmed") > 0, lit(False)).alias("overturned"),
    )

"""A fraud model trained incrementally on each daily load, without reprocessing earlier days.

The model is naive Bayes over hashed feature values. Its only state is two counts per hash slot,
so updates are additive, new categories need no vocabulary, and the model size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from riskflow.functions.arithmetic import round_to_bits
from riskflow.functions.times import DAY, calendar_columns, utc_date, utc_midnight
from riskflow.operators.reshape import create_report_df
from riskflow.sources.files import read_parquet_or_empty, save
from riskflow.sources.schemas import AMOUNT, LABEL, SCORE
from riskflow.workspace import Location

SLOTS = 8192
LOADS_PER_PASS = 64
# Smoothing: each class gets this many pseudo-rows from the pooled distribution, so low counts cannot dominate.
PRIOR_ROWS = 20.0


def _slots() -> list[Column]:
    """Return a hash slot expression for each feature. The amount is bucketed to its nearest power of two."""
    features = {
        "location_country": col("location_country"),
        "device_type": col("device_type"),
        AMOUNT: round_to_bits(AMOUNT, 1),
        **calendar_columns("tx_hour", "tx_dayofweek"),
    }
    return [
        pmod(xxhash64(lit(name), value), lit(SLOTS)).cast("int")
        for name, value in features.items()
    ]


def _arrived_since(day: date) -> Column:
    return col("ingested_at") >= utc_midnight(day)


@dataclass(frozen=True)
class CountModel:
    """Naive Bayes training counts, as ``counts[label, slot]``. The extra last slot holds each class's row count."""

    counts: np.ndarray = field(
        default_factory=lambda: np.zeros((2, SLOTS + 1), dtype=np.int64)
    )

    @property
    def rows_learned(self) -> int:
        return int(self.counts[:, -1].sum())

    def updated(
        self, labels: np.ndarray, slots: np.ndarray, counts: np.ndarray
    ) -> CountModel:
        """Return a new model with ``counts`` added at the given (label, slot) pairs."""
        totals = self.counts.copy()
        np.add.at(totals, (labels, slots), counts)
        return CountModel(totals)

    def log_odds(self) -> np.ndarray:
        """Return each slot's contribution to the log-odds of fraud; the last entry is the prior log-odds."""
        class_totals = self.counts[:, -1:]
        pooled_rates = (self.counts.sum(axis=0) + 1) / (class_totals.sum() + 1)
        likelihood = (self.counts + PRIOR_ROWS * pooled_rates) / (
            class_totals + PRIOR_ROWS
        )
        weights = np.where(
            self.counts.any(axis=0), np.log(likelihood[1] / likelihood[0]), 0.0
        )
        weights[-1] = np.log((class_totals[1, 0] + 1) / (class_totals[0, 0] + 1))
        return weights

    def save(self, file: Location) -> None:
        labels, slots = self.counts.nonzero()
        counts = self.counts[labels, slots]
        file.write_json(
            {
                "labels": labels.tolist(),
                "slots": slots.tolist(),
                "counts": counts.tolist(),
            }
        )

    @classmethod
    def load(cls, file: Location) -> CountModel:
        return cls().updated(
            **{
                name: np.array(values, dtype=np.int64)
                for name, values in file.read_json().items()
            }
        )


class DailyLearner:
    """Stores a model snapshot and predictions for each daily load under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._models = Location(spark, folder) / "models"
        self._predictions = Location(spark, folder) / "predictions"
        self._scored_through = Location(spark, folder) / "scored_through"

    def model_before(self, day: date) -> CountModel:
        """Return the latest model snapshot before ``day``, or an empty model if there is none."""
        snapshots = [
            name
            for name in self._models.names()
            if name.endswith(".json") and name < str(day)
        ]
        return (
            CountModel.load(self._models / snapshots[-1]) if snapshots else CountModel()
        )

    def catch_up(self, df: DataFrame, backfill_days: Iterable[date] = ()) -> DataFrame:
        """Train on and score the labelled rows of every pending load date, and return all predictions.

        The last processed day may have been incomplete, so it is reprocessed from the preceding snapshot,
        as is everything from the earliest of ``backfill_days`` on. Each load is scored by the snapshot saved
        before it. Pending loads are processed in batches of up to ``LOADS_PER_PASS`` that share the same scans.
        """
        pending_df = df.withColumn("load_date", utc_date("ingested_at"))
        if watermarks := self._scored_through.names():
            pending_df = pending_df.filter(
                _arrived_since(
                    min([date.fromisoformat(watermarks[-1]), *backfill_days])
                )
            )
        pending_days = sorted(
            row[0] for row in pending_df.select("load_date").distinct().collect()
        )
        for start in range(0, len(pending_days), LOADS_PER_PASS):
            days = pending_days[start : start + LOADS_PER_PASS]
            batch_df = pending_df.filter(
                _arrived_since(days[0]) & ~_arrived_since(days[-1] + DAY)
            )
            predictions = self._score(batch_df, self._learn(batch_df, days))
            save(
                predictions,
                self._predictions.path,
                partition_by=["load_date"],
                keep_other_partitions=True,
            )
            (self._scored_through / str(days[-1])).touch()
        return read_parquet_or_empty(
            self.spark, self._predictions.path, self._score(pending_df, {}).schema
        )

    def _learn(self, batch_df: DataFrame, days: list[date]) -> dict[date, CountModel]:
        """Update and save the model for each day, and return the model as it was before each day's update.

        Snapshots are named by date and row count, so one trained on more of the same day sorts later.
        """
        slots = explode(array(*_slots(), lit(SLOTS))).alias("slot")
        # At most days x 2 x (SLOTS + 1) counts are collected to the driver, regardless of load size.
        slot_counts = (
            batch_df.select("load_date", LABEL, slots)
            .groupBy("load_date", LABEL, "slot")
            .count()
            .toArrow()
        )
        dates, *columns = (column.to_numpy() for column in slot_counts.columns)
        previous_models = {}
        model = self.model_before(days[0])
        for day in days:
            previous_models[day] = model
            model = model.updated(
                *(column[dates == np.datetime64(day)] for column in columns)
            )
            file = self._models / f"{day}_{model.rows_learned:020d}.json"
            if not file.exists():
                model.save(file)
        return previous_models

    def _score(self, batch_df: DataFrame, models: dict[date, CountModel]) -> DataFrame:
        records = [
            {
                "load_date": day,
                "rows_learned": model.rows_learned,
                "_weights": model.log_odds(),
            }
            for day, model in models.items()
        ]
        # At most LOADS_PER_PASS x (SLOTS + 1) weights, about 4 MB, are broadcast.
        weights_df = create_report_df(
            self.spark,
            records,
            "load_date date, rows_learned bigint, _weights array<double>",
        )
        log_odds = sum(
            (get("_weights", slot) for slot in _slots()), get("_weights", SLOTS)
        )
        probability = when(col("rows_learned") > 0, 1 / (1 + exp(-log_odds)))
        return (
            batch_df.join(broadcast(weights_df), "load_date")
            .withColumn(SCORE, probability)
            .drop("_weights")
        )

"""Class imbalance handling: class weights, undersampling, oversampling and SMOTE.

All functions expect rows labelled 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, struct, when

from riskflow.functions.draws import DEFAULT_SEED, seeded_uniform_hash
from riskflow.operators.confusion import count_classes
from riskflow.operators.neighbours import DEFAULT_MAX_LINES, nearest_neighbours
from riskflow.operators.reshape import repeat_rows
from riskflow.operators.splitting import deal
from riskflow.sources.schemas import LABEL
from riskflow.workspace import materialize


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the fraud and non-fraud classes."""

    frauds: int = 0
    others: int = 0

    @property
    def rows(self) -> int:
        return self.frauds + self.others

    @property
    def fraud_weight(self) -> float:
        """The ratio of non-fraud to fraud rows, which balances the classes; 1 if there are no fraud rows."""
        return self.others / self.frauds if self.frauds else 1.0


def class_counts(df: DataFrame, label_col: str = LABEL) -> ClassCounts:
    return ClassCounts(*df.agg(*count_classes(label_col)).first())


def class_weight(counts: ClassCounts, label_col: str = LABEL) -> Column:
    """Return the sample weight expression: the fraud weight for fraud rows, otherwise 1."""
    return when(col(label_col) == 1, counts.fraud_weight).otherwise(1.0)


def with_class_weights(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Add a ``weight`` column that gives both classes the same total weight."""
    return df.withColumn("weight", class_weight(class_counts(df, label_col), label_col))


def undersample(
    df: DataFrame,
    negatives_per_fraud: int,
    label_col: str = LABEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all fraud rows and randomly sample exactly ``negatives_per_fraud`` non-fraud rows for each, if available."""
    is_fraud = col(label_col) == 1
    target_negatives = negatives_per_fraud * df.filter(is_fraud).count()
    split_df = deal(
        df,
        [label_col],
        lambda size: [when(is_fraud, size).otherwise(target_negatives)],
        seed,
    )
    return split_df.filter(col("part") == 0).select(*df.columns)


def oversample(
    df: DataFrame, negatives_per_fraud: int, label_col: str = LABEL
) -> DataFrame:
    """Replicate fraud rows to about one per ``negatives_per_fraud`` non-fraud rows. Adds ``copy_no``."""
    counts = class_counts(df, label_col)
    num_copies = (
        max(1, counts.others // (negatives_per_fraud * counts.frauds))
        if counts.frauds
        else 1
    )
    replicated = repeat_rows(df.filter(col(label_col) == 1), num_copies, "copy_no")
    return (
        df.filter(col(label_col) == 0)
        .withColumn("copy_no", lit(1))
        .unionByName(replicated)
    )


def generate_smote_samples(
    examples: DataFrame,
    continuous_col: str,
    discrete_cols: Sequence[str],
    per_point: int,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    max_lines: int = DEFAULT_MAX_LINES,
) -> DataFrame:
    """Generate SMOTE samples (Chawla et al., 2002) between each distinct example and its ``k`` nearest neighbours.

    Each output row contains the structs ``base``, ``neighbour`` and ``new``, its ``copy_no``, and
    ``gap``, the interpolation factor from 0 (base) to 1 (neighbour).
    """
    features = [continuous_col, *discrete_cols]
    points = materialize(examples.select(*features).dropna().distinct())
    knn_df = nearest_neighbours(
        points, continuous_col, discrete_cols, k, max_lines
    ).filter(F.size("neighbours") > 0)

    def draw_uniform(salt: str) -> Column:
        return seeded_uniform_hash([lit(salt), "point", "copy_no"], seed)

    pairs = repeat_rows(knn_df, per_point, "copy_no").select(
        col("point").alias("base"),
        "copy_no",
        get(
            "neighbours",
            floor(draw_uniform("neighbour") * F.size("neighbours")).cast("int"),
        ).alias("neighbour"),
        draw_uniform("gap").alias("gap"),
    )
    base = col("base")
    neighbour = col("neighbour")
    interpolated = (
        (base[name] + col("gap") * (neighbour[name] - base[name])).alias(name)
        for name in features
    )
    return pairs.withColumn("new", struct(*interpolated))

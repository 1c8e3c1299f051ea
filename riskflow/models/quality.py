"""Evaluation metrics collected to the driver for model selection and reporting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame

from riskflow.operators.curves import evaluate
from riskflow.sources.schemas import LABEL, SCORE


@dataclass(frozen=True)
class QualityMetrics:
    """Classification metrics for one set of predictions. The defaults represent an empty set."""

    tp: int = 0
    fp: int = 0
    fn: int = 0
    tn: int = 0
    precision: float = 0.0
    recall: float = 0.0
    f1: float = 0.0
    auprc: float | None = None
    auroc: float | None = None
    recall_at_fpr: float | None = None

    @property
    def frauds(self) -> int:
        return self.tp + self.fn

    @property
    def rows(self) -> int:
        return self.frauds + self.fp + self.tn

    @property
    def tuning_score(self) -> float:
        """The AUPRC, falling back to 0 if no rows are fraud and to 1 if all rows are."""
        return float(self.frauds > 0) if self.auprc is None else self.auprc


def evaluate_predictions(
    predictions: Iterable[DataFrame], by: Sequence[str]
) -> dict[tuple, QualityMetrics]:
    """Return the metrics for each group of predictions, keyed by its ``by`` values.

    Results are collected to the driver, so the number of groups must be small (e.g. candidates or folds).
    Empty groups get the default metrics.
    """
    projected_dfs = (df.select(*by, SCORE, LABEL) for df in predictions)
    metrics = defaultdict(QualityMetrics)
    for row in (
        evaluate(reduce(DataFrame.unionByName, projected_dfs), by)
        .dropna(subset=["tp"])
        .collect()
    ):
        metrics[tuple(row[name] for name in by)] = QualityMetrics(
            *(row[field.name] for field in fields(QualityMetrics))
        )
    return metrics

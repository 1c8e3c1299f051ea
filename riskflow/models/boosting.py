"""Training, scoring and saving the boosted-tree fraud classifier."""

from __future__ import annotations

import logging
import math
import time
from collections import ChainMap, Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, when

from riskflow.concurrency import map_concurrently, run_concurrently
from riskflow.functions.draws import DEFAULT_SEED
from riskflow.models.preprocessing import (
    FEATURES,
    STANDARD_FEATURES,
    FeatureSpec,
    fit_preprocessing,
    slot_sources,
)
from riskflow.models.sparse_fit import fit_sparse_classifiers
from riskflow.operators.confusion import is_alert
from riskflow.operators.history import PointInTimeHistory
from riskflow.operators.rebalancing import ClassCounts, class_counts, class_weight
from riskflow.operators.reshape import with_copy_numbers
from riskflow.operators.splitting import deal
from riskflow.sources.schemas import LABEL, SCORE
from riskflow.workspace import Location, checkpoint

logger = logging.getLogger(__name__)

# Small inputs are split by row count into up to SMALL_TASKS partitions; large inputs are split by value count.
SMALL_TASKS = 8
SMALL_TASK_ROWS = 25_000
LARGE_TASK_VALUES = 8_000_000
# MLlib's trainer caches a dense rows x slots matrix. Training sets with more values than this use the sparse trainer.
MAX_DENSE_VALUES_SETTING = "spark.riskflow.maxDenseValues"
DEFAULT_MAX_DENSE_VALUES = 8_000_000
UNTRAINED_MARKER = "_UNTRAINED"
_HISTORY_FILE = "history.json"
# Smaller gains are floating-point noise, which could split even a pure node.
MIN_INFO_GAIN = 1e-12


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees.

    ``row_share`` is the fraction of rows sampled per tree and ``column_share`` the fraction of features per
    split. A leaf must hold at least ``min_leaf_share`` of the total weight. ``weigh_classes`` gives fraud
    and non-fraud rows equal total weight.

    Boosting scans its input once per tree level, so training is capped at ``max_training_rows`` labelled
    rows (0: no limit). Above the cap, classes are downsampled, majority class first, and reweighted
    to their original sizes. Class counts, preprocessing, evaluation and scoring always use all rows.
    """

    tree_count: int = 20
    max_depth: int = 4
    learning_rate: float = 0.3
    row_share: float = 1.0
    column_share: float = 1.0
    min_leaf_share: float = 0.0
    max_bins: int = 64
    weigh_classes: bool = True
    max_training_rows: int = 10_000_000
    seed: int = DEFAULT_SEED

    @property
    def subsamples(self) -> bool:
        """Whether row or feature subsampling is enabled."""
        return self.row_share != 1 or self.column_share != 1


DEFAULT_TREES = TreeSettings()


def _with_probability(
    encoded_df: DataFrame, gbt_model: GBTClassificationModel, output_col: str
) -> DataFrame:
    fraud_probability = vector_to_array(col(gbt_model.getProbabilityCol()))[1]
    return gbt_model.transform(encoded_df).select(
        *encoded_df.columns, fraud_probability.alias(output_col)
    )


@dataclass(frozen=True)
class FraudModel:
    """Fitted preprocessing and the trees trained on its output. Saved as one Spark ``PipelineModel``.

    If ``history`` is set, the model expects its point-in-time feature columns. The definition is saved with
    the model, so every scoring path derives them exactly as training did.
    """

    preprocessing: PipelineModel
    trees: GBTClassificationModel
    history: PointInTimeHistory | None = None

    @property
    def is_trained(self) -> bool:
        """Whether any tree has a split. Otherwise every payment gets the same score."""
        return self.trees.totalNumNodes > self.trees.getNumTrees

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud ``probability`` and the 0/1 ``prediction`` to a batch or streaming DataFrame."""
        scored_df = _with_probability(
            self.preprocessing.transform(df), self.trees, SCORE
        )
        return scored_df.select(
            *df.columns, SCORE, is_alert().cast("int").alias("prediction")
        )

    def importances(self) -> dict[str, float]:
        """Return each input column's fraction of the total split gain, summed over its one-hot slots."""
        source_cols = slot_sources(self.preprocessing)
        importance_by_col = Counter(dict.fromkeys(source_cols, 0.0))
        for source_col, importance in zip(
            source_cols, self.trees.featureImportances.toArray()
        ):
            importance_by_col[source_col] += float(importance)
        return dict(importance_by_col)

    def first_trees(self, num_trees: int) -> FraudModel:
        """Return the model truncated to its first ``num_trees`` trees, equivalent to training with that many."""
        if num_trees >= self.trees.getNumTrees:
            return self
        # Only the JVM side has a constructor that takes trees.
        java_class = (
            SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        java_model = self.trees._java_obj
        truncated = java_class(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
        param_map = java_model.extractParamMap().put(java_model.maxIter(), num_trees)
        return replace(
            self, trees=GBTClassificationModel._from_java(truncated.copy(param_map))
        )

    def save(self, path: str) -> None:
        """Save the model as one pipeline, overwriting any existing one, and add ``UNTRAINED_MARKER`` if untrained."""
        PipelineModel(
            [*self.preprocessing.stages, self.trees]
        ).write().overwrite().save(path)
        model_dir = Location(SparkSession.active(), path)
        if self.history is not None:
            (model_dir / _HISTORY_FILE).write_json(asdict(self.history))
        if not self.is_trained:
            (model_dir / UNTRAINED_MARKER).touch()

    @classmethod
    def load(cls, path: str) -> FraudModel:
        *preprocessing, gbt_model = PipelineModel.load(path).stages
        history_file = Location(SparkSession.active(), path) / _HISTORY_FILE
        history = (
            PointInTimeHistory(**history_file.read_json())
            if history_file.exists()
            else None
        )
        model = cls(PipelineModel(preprocessing), gbt_model, history)
        if not model.is_trained:
            logger.warning(
                "The model at %s is untrained and scores every payment alike", path
            )
        return model


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, encoded once so that any number of models can be fitted on them."""

    preprocessing: PipelineModel
    vectors: DataFrame
    counts: ClassCounts
    is_large: bool = False

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        spec: FeatureSpec = STANDARD_FEATURES,
        settings: TreeSettings = DEFAULT_TREES,
    ) -> TrainingSet:
        """Fit the preprocessing on all rows and encode the training sample. Labels must be 0 or 1.

        Partitioning and sort order depend only on the data, so the trees do not depend on how the table is stored.
        """
        examples = with_copy_numbers(df.select(*spec.inputs, LABEL), "_copy")
        counts, preprocessing = run_concurrently(
            df.sparkSession,
            lambda: class_counts(examples),
            lambda: fit_preprocessing(examples, spec),
        )
        sample_size = min(counts.rows, settings.max_training_rows or counts.rows)
        sample_df = (
            _weighted_sample(examples, counts, sample_size, settings.seed)
            if sample_size > 1
            else _placeholder_examples(examples)
        )
        num_values = sample_size * len(slot_sources(preprocessing))
        num_partitions = max(
            min(sample_size // SMALL_TASK_ROWS + 1, SMALL_TASKS),
            math.ceil(num_values / LARGE_TASK_VALUES),
        )
        partitioned_df = sample_df.repartition(
            num_partitions, *examples.columns
        ).sortWithinPartitions(*examples.columns)
        vectors = preprocessing.transform(partitioned_df).select(
            FEATURES, LABEL, "weight"
        )
        max_dense_values = int(
            df.sparkSession.conf.get(
                MAX_DENSE_VALUES_SETTING, str(DEFAULT_MAX_DENSE_VALUES)
            )
        )
        return cls(
            preprocessing, checkpoint(vectors), counts, num_values > max_dense_values
        )

    def fit(self, settings: TreeSettings = DEFAULT_TREES) -> FraudModel:
        """Fit one model and log the training time."""
        return self._fit_alike([settings])[settings]

    def fit_each(
        self, candidates: Sequence[TreeSettings]
    ) -> dict[TreeSettings, FraudModel]:
        """Fit distinct candidates concurrently. On a large set, candidates with the same binning share that step.

        Subsampling caches a dense copy of the rows, so on a large set those fits run sequentially.
        """
        groups, fitted = defaultdict(list), []
        for settings in candidates:
            if self._is_sparse(settings):
                groups[settings.weigh_classes, settings.max_bins, settings.seed].append(
                    settings
                )
            elif self.is_large:
                fitted.append(self._fit_alike([settings]))
            else:
                groups[settings].append(settings)
        fitted += map_concurrently(
            self.vectors.sparkSession, self._fit_alike, groups.values()
        )
        return dict(ChainMap(*fitted))

    def _is_sparse(self, settings: TreeSettings) -> bool:
        return self.is_large and not settings.subsamples

    def _fit_alike(
        self, group: Sequence[TreeSettings]
    ) -> dict[TreeSettings, FraudModel]:
        use_class_weights = group[0].weigh_classes and self.counts.others > 0
        train_df = self.vectors.withColumn(
            "weight",
            col("weight") * (class_weight(self.counts) if use_class_weights else 1.0),
        )
        start_time = time.perf_counter()
        classifiers = [_build_classifier(settings) for settings in group]
        if self._is_sparse(group[0]):
            fitted = fit_sparse_classifiers(classifiers, train_df)
        else:
            fitted = [classifier.fit(train_df) for classifier in classifiers]
        elapsed_seconds = time.perf_counter() - start_time
        models = {
            settings: FraudModel(self.preprocessing, gbt_model)
            for settings, gbt_model in zip(group, fitted)
        }
        for settings, model in models.items():
            logger.info(
                "Trained %d trees on %d rows in %.2f s",
                settings.tree_count,
                self.counts.rows,
                elapsed_seconds,
            )
            if not model.is_trained:
                logger.warning(
                    "The model is untrained: no split was found in %s", self.counts
                )
        return models

    def score_candidates(
        self, models: Sequence[FraudModel], df: DataFrame
    ) -> DataFrame:
        """Score rows with several models fitted on this set, in one scan; ``candidate`` is a model's index."""
        scored_df = self.preprocessing.transform(df)
        score_cols = [f"_candidate_{index}" for index in range(len(models))]
        for model, score_col in zip(models, score_cols):
            scored_df = _with_probability(scored_df, model.trees, score_col)
        return scored_df.select(
            *df.columns, posexplode(array(*score_cols)).alias("candidate", SCORE)
        )


def _build_classifier(settings: TreeSettings) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol="weight",
        maxIter=settings.tree_count,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=(
            "all" if settings.column_share == 1 else str(settings.column_share)
        ),
        minWeightFractionPerNode=settings.min_leaf_share,
        minInfoGain=MIN_INFO_GAIN,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )


def _weighted_sample(
    examples: DataFrame, counts: ClassCounts, sample_size: int, seed: int
) -> DataFrame:
    """Return a stratified sample of exactly ``sample_size`` rows, with ``weight`` the inverse sampling rate.

    Each class gets half the sample; a class with fewer rows is kept in full and the other fills the rest.
    """
    if sample_size == counts.rows:
        return examples.withColumn("weight", lit(1.0))
    num_frauds = min(counts.frauds, max(sample_size // 2, sample_size - counts.others))
    class_quota = when(col(LABEL) == 1, num_frauds).otherwise(sample_size - num_frauds)
    sample_df = deal(
        examples, [LABEL], lambda _: [class_quota], seed, is_distinct=True
    ).filter(col("part") == 0)
    return sample_df.select(
        *examples.columns, (col("stratum_rows") / class_quota).alias("weight")
    )


def _placeholder_examples(examples: DataFrame) -> DataFrame:
    """Return one null-feature row per class, as Spark needs at least two rows to fit. The model then predicts 0.5."""
    placeholder_df = examples.sparkSession.range(2).select(
        col("id").alias(LABEL), lit(1.0).alias("weight")
    )
    return examples.limit(0).unionByName(placeholder_df, allowMissingColumns=True)


def train(
    df: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    settings: TreeSettings = DEFAULT_TREES,
) -> FraudModel:
    """Fit preprocessing and trees on rows labelled 0 or 1. If no split is found, the model is untrained."""
    return TrainingSet.from_rows(df, spec, settings).fit(settings)

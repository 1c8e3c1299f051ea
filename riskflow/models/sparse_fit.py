"""Fit a ``GBTClassifier`` without creating a dense copy of every row.

MLlib chooses the split thresholds and the result is an MLlib model, so the trees match those from the
built-in ``fit`` and score, save and load the same way. Only the JVM API exposes these two steps separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from riskflow.concurrency import map_concurrently
from riskflow.models.histograms import (
    Bins,
    SplitLimits,
    Node,
    binned_blocks,
    fit_boosted_trees,
)


def _count_rows_and_fit_bins(
    classifier: JavaObject, train_df: DataFrame
) -> tuple[int, Bins]:
    """Return the row count and feature bins. One-hot slots always get a split, however rare the category."""
    jvm = train_df.sparkSession._jvm

    def get_scala_object(name: str) -> JavaObject:
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    attributes = (
        train_df.schema[classifier.getFeaturesCol()]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
    )
    one_hot = {attribute["idx"]: 2 for attribute in attributes.get("binary", [])}
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(classifier.getMaxBins())
    strategy.setCategoricalFeaturesInfo(one_hot)
    instances = get_scala_object("util.DatasetUtils").extractInstances(
        classifier, train_df._jdf, jvm.scala.Some(2)
    )
    metadata = get_scala_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = get_scala_object("tree.impl.RandomForest").findSplits(
        instances, metadata, classifier.getSeed()
    )
    thresholds = [
        [0.5] if i in one_hot else [split.threshold() for split in splits[i]]
        for i in range(len(splits))
    ]
    return metadata.numExamples(), Bins(thresholds)


def _to_spark_model(
    spark: SparkSession,
    classifier: JavaObject,
    trees: Sequence[Sequence[Node]],
    weights: Sequence[float],
    bins: Bins,
) -> GBTClassificationModel:
    gateway = spark.sparkContext._gateway
    ml = spark._jvm.org.apache.spark.ml
    num_features = len(bins.of_zero)
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    double = gateway.jvm.double
    variance_cls = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def to_java_array(element_type: JavaClass, items: Sequence) -> JavaObject:
        java_array = gateway.new_array(element_type, len(items))
        java_array[:] = items
        return java_array

    def to_java_node(nodes: Sequence[Node], index: int) -> JavaObject:
        node = nodes[index]
        impurity_stats = variance_cls(
            to_java_array(double, node.totals[1:].tolist()), int(node.totals[0])
        )
        if node.left is None:
            return leaf_cls(node.mean, impurity_stats.calculate(), impurity_stats)
        children = to_java_node(nodes, node.left), to_java_node(nodes, node.left + 1)
        split = split_cls(
            int(bins.features[node.last_left_bin]),
            float(bins.upper_ends[node.last_left_bin]),
        )
        return internal_cls(
            node.mean,
            impurity_stats.calculate(),
            node.gain,
            *children,
            split,
            impurity_stats,
        )

    tree_cls = ml.regression.DecisionTreeRegressionModel
    java_trees = to_java_array(
        tree_cls, [tree_cls(to_java_node(nodes, 0), num_features) for nodes in trees]
    )
    model = ml.classification.GBTClassificationModel(
        classifier.uid(), java_trees, to_java_array(double, weights), num_features, 2
    )
    return GBTClassificationModel._from_java(model.copy(classifier.extractParamMap()))


def fit_sparse_classifiers(
    classifiers: Sequence[GBTClassifier], df: DataFrame
) -> list[GBTClassificationModel]:
    """Fit all classifiers, binning the data only once. Each model matches ``fit(df)`` up to rounding.

    The classifiers must share their columns, ``maxBins`` and ``seed``, and must not subsample rows or features.
    """
    if any(
        clf.getSubsamplingRate() != 1 or clf.getFeatureSubsetStrategy() != "all"
        for clf in classifiers
    ):
        raise ValueError(
            "trees that draw rows or features need the classifier's own fit"
        )
    spark, first_clf = df.sparkSession, classifiers[0]
    train_df = df.select(
        first_clf.getFeaturesCol(), first_clf.getLabelCol(), first_clf.getWeightCol()
    )
    num_rows, bins = _count_rows_and_fit_bins(first_clf._to_java(), train_df)
    blocks = binned_blocks(train_df, num_rows, bins).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def fit(clf: GBTClassifier) -> GBTClassificationModel:
        weights = [1.0] + [clf.getStepSize()] * (clf.getMaxIter() - 1)
        limits = SplitLimits(
            clf.getMaxDepth(), clf.getMinInfoGain(), clf.getMinWeightFractionPerNode()
        )
        return _to_spark_model(
            spark,
            clf._to_java(),
            fit_boosted_trees(blocks, bins, weights, limits),
            weights,
            bins,
        )

    try:
        # Populate the cache first so that concurrent fits do not each recompute the blocks.
        blocks.count()
        return map_concurrently(spark, fit, classifiers)
    finally:
        blocks.unpersist()

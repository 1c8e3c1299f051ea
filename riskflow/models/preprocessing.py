"""Spark ML pipeline that converts payment columns into a feature vector.

Calendar features, imputation and scaling run in one SQL transformer, and the other steps are built-in stages.
A saved pipeline therefore loads in any Spark application, with or without this package.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, grouping_id, lit, struct

from riskflow.functions.arithmetic import sample_stddev
from riskflow.functions.times import calendar_sql
from riskflow.operators.cleaning import MISSING_CATEGORY
from riskflow.operators.quantiles import exact_median
from riskflow.sources.schemas import AMOUNT, TIME

FEATURES = "features"
HASHED = "hashed"


@dataclass(frozen=True)
class FeatureSpec:
    """Feature vector layout: one-hot ``categorical`` columns, ``numeric``, ``calendar``, then ``hashed``.

    Every category seen in training gets a slot, and exceeding ``max_one_hot_slots`` raises an error.
    Unseen categories are encoded as all zeros, as are nulls unless ``null_is_category`` maps them to
    'missing'. ``hashed`` columns need no vocabulary: their values share ``hash_width`` slots.

    Numeric nulls are imputed with the column's entry in ``fill_values``, or the median if the column is
    in ``median_imputed``, or else the mean. All numeric features are then divided by their sample
    standard deviation, after subtracting the mean if ``centre`` is set.
    """

    categorical: tuple[str, ...] = ("location_country", "device_type")
    numeric: tuple[str, ...] = (AMOUNT,)
    calendar: tuple[str, ...] = ("tx_hour", "tx_dayofweek")
    median_imputed: tuple[str, ...] = ()
    fill_values: Mapping[str, float | None] = field(default_factory=dict)
    null_is_category: bool = False
    centre: bool = False
    hashed: tuple[str, ...] = ()
    hash_width: int = 256
    max_one_hot_slots: int = 100_000

    @property
    def inputs(self) -> tuple[str, ...]:
        """The required input columns."""
        return (
            self.categorical
            + self.numeric
            + ((TIME,) if self.calendar else ())
            + self.hashed
        )

    @property
    def numbers(self) -> tuple[str, ...]:
        return self.numeric + self.calendar

    def with_medians_of(self, df: DataFrame) -> FeatureSpec:
        """Return a copy of this spec with the medians computed from ``df`` and stored in ``fill_values``."""
        medians = {name: exact_median(df, name) for name in self.median_imputed}
        return replace(
            self, median_imputed=(), fill_values={**medians, **self.fill_values}
        )

    def category_sql(self) -> dict[str, str]:
        """Return the SQL expression for each categorical column's label.

        Labels are prefixed with '=' because Spark ML rejects empty strings as attribute names.
        """
        fallback = f"'{MISSING_CATEGORY}'" if self.null_is_category else "NULL"
        return {
            name: f"concat('=', coalesce(string(`{name}`), {fallback}))"
            for name in self.categorical
        }

    def number_sql(self) -> dict[str, str]:
        """Return the SQL expression for each numeric and calendar feature before scaling."""
        expressions = {name: f"double(`{name}`)" for name in self.numeric}
        for name, value in self.fill_values.items():
            expressions[name] = f"coalesce({expressions[name]}, {_sql_number(value)})"
        return expressions | {
            name: f"double({calendar_sql(TIME)[name]})" for name in self.calendar
        }


STANDARD_FEATURES = FeatureSpec()

Vocabularies = dict[str, list[str]]
Moments = dict[str, tuple[float | None, float | None]]


def sql_stage(columns: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds columns defined by SQL expressions."""
    projections = "".join(
        f", {expression} AS `{name}`" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *{projections} FROM __THIS__")


def fit_preprocessing(
    df: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> PipelineModel:
    """Fit the pipeline that adds the calendar columns, ``<category>_index`` columns and ``features``.

    Categories are indexed by descending frequency, with ties broken by code point.
    """
    spec = spec.with_medians_of(df)
    vocabularies, moments = _fit_statistics(df, spec)

    derived_cols = {name: calendar_sql(TIME)[name] for name in spec.calendar}
    for name, sql in spec.category_sql().items():
        derived_cols |= (
            {f"{name}_label": sql} if vocabularies[name] else {f"{name}_index": "0D"}
        )
    for name, sql in spec.number_sql().items():
        mean, stddev = moments[name]
        shifted_sql = f"coalesce({sql}, {_sql_number(mean)}) - {_sql_number(mean if spec.centre else 0.0)}"
        derived_cols[f"{name}_scaled"] = (
            f"({shifted_sql}) / {_sql_number(stddev)}" if stddev else "0D"
        )
    prep_stage = sql_stage(derived_cols)

    one_hot_vocabs = {
        name: vocabulary for name, vocabulary in vocabularies.items() if vocabulary
    }
    feature_cols = [f"{name}_onehot" for name in one_hot_vocabs] + [
        f"{name}_scaled" for name in spec.numbers
    ]
    stages = [
        prep_stage,
        *(
            _one_hot_stages(prep_stage.transform(df), one_hot_vocabs)
            if one_hot_vocabs
            else []
        ),
    ]
    if spec.hashed:
        feature_cols.append(f"{HASHED}_slots")
        hashed_cols = list(spec.hashed)
        hasher = FeatureHasher(
            numFeatures=spec.hash_width,
            inputCols=hashed_cols,
            categoricalCols=hashed_cols,
        )
        stages.append(hasher.setOutputCol(feature_cols[-1]))
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=feature_cols, outputCol=FEATURES)]
    )


def slot_sources(preprocessing: PipelineModel) -> list[str]:
    """Return the source column name, or ``HASHED``, for each slot of the feature vector."""
    indexers = (
        stage for stage in preprocessing.stages if isinstance(stage, StringIndexerModel)
    )
    widths = {
        indexer.getInputCol().removesuffix("_label"): len(indexer.labels)
        for indexer in indexers
    }
    widths |= {
        HASHED: stage.getNumFeatures()
        for stage in preprocessing.stages
        if isinstance(stage, FeatureHasher)
    }
    source_cols = (
        input_col.rpartition("_")[0]
        for input_col in preprocessing.stages[-1].getInputCols()
    )
    return [name for name in source_cols for _ in range(widths.get(name, 1))]


def _sql_number(value: float | None) -> str:
    return f"double('{value or 0.0!r}')"


def _fit_statistics(df: DataFrame, spec: FeatureSpec) -> tuple[Vocabularies, Moments]:
    """Compute vocabularies (by descending frequency) and numeric means and standard deviations in one scan."""
    values_df = df.withColumns(
        {
            name: expr(sql)
            for name, sql in (spec.category_sql() | spec.number_sql()).items()
        }
    )
    if spec.categorical:
        is_overall = grouping_id() == 2 ** len(spec.categorical) - 1
        grouped = values_df.groupingSets(
            [[], *([name] for name in spec.categorical)], *spec.categorical
        )
    else:
        is_overall = lit(True)
        grouped = values_df.groupBy()
    stats_df = grouped.agg(
        count("*").alias("_rows"),
        is_overall.alias("_overall"),
        *(struct(avg(name), sample_stddev(name)).alias(name) for name in spec.numbers),
    )
    stats = stats_df.take(spec.max_one_hot_slots + 2)
    if sum(not row["_overall"] for row in stats) > spec.max_one_hot_slots:
        raise ValueError(
            f"{list(spec.categorical)} have too many values to one-hot encode; hash them instead"
        )

    vocabularies = {
        name: [
            label
            for _, label in sorted(
                (-row["_rows"], row[name]) for row in stats if row[name] is not None
            )
        ]
        for name in spec.categorical
    }
    overall_stats = next(
        (row for row in stats if row["_overall"]),
        dict.fromkeys(spec.numbers, (None, None)),
    )
    return vocabularies, {name: tuple(overall_stats[name]) for name in spec.numbers}


def _one_hot_stages(
    prepared_df: DataFrame, vocabularies: Vocabularies
) -> list[Transformer]:
    indexers = [
        StringIndexerModel.from_labels(
            vocabulary, f"{name}_label", f"{name}_index", handleInvalid="keep"
        )
        for name, vocabulary in vocabularies.items()
    ]
    # Nulls and unseen values get the last index, which the encoder maps to all zeros.
    encoder = OneHotEncoder(
        inputCols=[f"{name}_index" for name in vocabularies],
        outputCols=[f"{name}_onehot" for name in vocabularies],
    )
    return [*indexers, encoder.fit(PipelineModel(indexers).transform(prepared_df))]

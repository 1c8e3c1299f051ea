"""Data quality rules and per-rule failure counts. Null values fail every rule."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from riskflow.functions.arithmetic import ratio_or_zero
from riskflow.operators.reshape import stack_records


@dataclass(frozen=True)
class UniqueRule:
    """Require the column's values to be unique."""

    column: str

    def judge(self, value_counts: DataFrame) -> DataFrame:
        """Add a ``passes`` flag that is true for non-null values that occur exactly once."""
        return value_counts.withColumn(
            "passes", col(self.column).isNotNull() & (col("count") == 1)
        )


@dataclass(frozen=True)
class ForeignKeyRule:
    """Require each value to exist in the same-named column of the reference table, ``register``."""

    column: str
    register: DataFrame

    def judge(self, value_counts: DataFrame) -> DataFrame:
        reference_keys = (
            self.register.select(self.column).distinct().withColumn("passes", lit(True))
        )
        return value_counts.join(reference_keys, self.column, "left")


def _count_rule_failures(
    df: DataFrame, weight: Column, conditions: Mapping[str, Column]
) -> DataFrame:
    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    counts = {
        name: {
            "rows_checked": sum_or_zero(weight),
            "rows_failed": sum_or_zero(when(condition, 0).otherwise(weight)),
        }
        for name, condition in conditions.items()
    }
    return df.select(stack_records("rule_name", counts))


def validate(
    df: DataFrame, rules: Mapping[str, Column | UniqueRule | ForeignKeyRule]
) -> DataFrame:
    """Return one row per rule with ``rows_checked``, ``rows_failed`` and ``failure_rate``.

    All column predicates are evaluated in a single scan. Uniqueness and foreign key rules use counts
    per value, so a hot key is aggregated to a single row before it is shuffled or joined.
    """
    conditions = {
        name: rule for name, rule in rules.items() if isinstance(rule, Column)
    }
    reports = [_count_rule_failures(df, lit(1), conditions)] if conditions else []
    for name, rule in rules.items():
        if name not in conditions:
            rule_results = rule.judge(df.groupBy(rule.column).count())
            reports.append(
                _count_rule_failures(rule_results, col("count"), {name: col("passes")})
            )
    failure_rate = ratio_or_zero(col("rows_failed"), col("rows_checked"))
    return reduce(DataFrame.unionByName, reports).withColumn(
        "failure_rate", failure_rate
    )

"""DataFrame reshaping and partitioning helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.workspace import materialize

COPIES_PER_CHUNK = 10_000
MIN_CLUSTERING_PARTITIONS = 200
# Below this range a shuffle is not worth its cost; above it a table already spans several Parquet row groups.
REPARTITION_BYTES_RANGE = range(2**20, 2**27)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    The optimizer inlines a projected expression into every predicate that references it, but a
    generator acts as an optimization barrier.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(record)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rebalance_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write, coalescing small partitions and splitting skewed ones.

    The initial partition count is high so that a few dozen dates do not hash to the same partitions
    before Spark coalesces them into evenly sized tasks.
    """
    return df.hint(
        "rebalance",
        max(shuffle_partitions(df.sparkSession), MIN_CLUSTERING_PARTITIONS),
        *columns,
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_out(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the input is small enough to be one partition."""
    if df.isStreaming or estimated_bytes(df) not in REPARTITION_BYTES_RANGE:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def stack_records(key_col: str, records: Mapping[Any, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per record: its key in ``key_col``, then its fields."""
    return inline(
        array(
            *(
                struct(
                    lit(key).alias(key_col),
                    *(value.alias(name) for name, value in record.items()),
                )
                for key, record in records.items()
            )
        )
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column], count: int, rank: str
) -> DataFrame:
    """Return the first ``count`` rows in the given order, numbered from 1 in column ``rank``."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn(rank, row_number().over(Window.orderBy(*order_by)))


def repeat_rows(df: DataFrame, num_copies: int, number: str) -> DataFrame:
    """Replicate each row ``num_copies`` times (at least 1), numbering the copies from 1 in column ``number``.

    Above ``COPIES_PER_CHUNK`` copies, the work is split into chunks and repartitioned across the
    cluster before the rows are exploded.
    """
    if num_copies < 1:
        raise ValueError("rows must be repeated at least once")
    chunk_starts = sequence(lit(1), lit(num_copies), lit(COPIES_PER_CHUNK))
    chunks = df.withColumn("_first", explode(chunk_starts))
    if num_copies > COPIES_PER_CHUNK:
        chunks = chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
        )
    chunk_end = least(col("_first") + (COPIES_PER_CHUNK - 1), lit(num_copies))
    return chunks.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias(number)
    )


def with_copy_numbers(df: DataFrame, number: str) -> DataFrame:
    """Number duplicate rows from 1, making every row unique regardless of row order or partitioning.

    Duplicates are counted before the shuffle, and heavily duplicated rows are re-expanded in parallel chunks.
    """
    counts = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    num_copies = col("_copies")
    chunk_start = col("_first")
    overflow_chunks = (
        counts.where(num_copies > COPIES_PER_CHUNK)
        .withColumn(
            "_first",
            explode(
                sequence(lit(COPIES_PER_CHUNK + 1), num_copies, lit(COPIES_PER_CHUNK))
            ),
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + (COPIES_PER_CHUNK - 1), num_copies)
    )
    chunks = counts.withColumn("_first", lit(1)).unionByName(overflow_chunks)
    return chunks.select(*df.columns, explode(copy_numbers).alias(number))


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], columns: str
) -> DataFrame:
    """Create a small DataFrame from Python records using the DDL schema in ``columns``. Extra keys are ignored."""
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )

"""Read and write files in the formats Spark supports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from riskflow.functions.times import DAY, utc_date, utc_midnight
from riskflow.operators.reshape import rebalance_for_write, create_empty_df
from riskflow.sources.schemas import DATE, TABLES, TIME, enforce_schema
from riskflow.workspace import Location, materialize

_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")
# Spark ships the Avro reader and writer, but only an extra package registers their short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}
# Each table's event-time column and the date column it may be partitioned by.
_DATE_COLUMNS_BY_TABLE = {
    "card_transactions": (TIME, DATE),
    "score_log": ("scored_at", "score_date"),
}


def load(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read Parquet, ORC, Avro, CSV, JSON or XML files.

    Self-describing formats are validated against ``schema``; text formats are parsed with it.
    If no schema is given, Spark infers one.
    """
    reader = spark.read.format(_PROVIDERS.get(file_format, file_format)).options(
        **options
    )
    if schema is None:
        return reader.load(path)
    if file_format in _SELF_DESCRIBING_FORMATS:
        return enforce_schema(reader.load(path), schema, path)
    return reader.schema(schema).load(path)


def load_with_quarantine(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    **options: str | bool,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV, JSON or XML in permissive mode and return the valid rows and the corrupt ``raw_record`` rows."""
    read_schema = StructType([*schema, StructField("raw_record", StringType())])
    # Spark only validates the columns a query reads, so materialize first to keep column pruning from hiding errors.
    parsed_df = materialize(
        load(
            spark,
            path,
            file_format,
            read_schema,
            columnNameOfCorruptRecord="raw_record",
            **options,
        )
    )
    is_corrupt = col("raw_record").isNotNull()
    return parsed_df.filter(~is_corrupt).drop("raw_record"), parsed_df.filter(
        is_corrupt
    ).select("raw_record")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing its schema.

    An empty partitioned table has no files to infer a schema from, so it falls back to the declared schema.
    """
    table = Location(spark, table_path(data_dir, name))
    try:
        return load(spark, table.path)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA" or any(
            name[0] not in "_." for name in table.names()
        ):
            raise
        return create_empty_df(spark, TABLES[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or directory) from ``data_dir`` and enforce its declared schema."""
    return enforce_schema(
        _stored(spark, data_dir, name), TABLES[name], table_path(data_dir, name)
    )


def read_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the transactions table (all columns by default)."""
    return read_table(spark, data_dir, "card_transactions").select(*(columns or ["*"]))


def days_predicate(time_column: str, days: Iterable[date]) -> Column:
    """Build a filter for timestamps on the given UTC days, using ranges to allow predicate pushdown."""
    selected_days = set(days)
    starts = sorted(day for day in selected_days if day - DAY not in selected_days)
    ends = sorted(day + DAY for day in selected_days if day + DAY not in selected_days)
    return reduce(
        or_,
        (_range_predicate(time_column, start, end) for start, end in zip(starts, ends)),
        lit(False),
    )


def _range_predicate(
    column: str, start: date | None, end: date | None, to_bound: Callable = utc_midnight
) -> Column:
    start_predicate = lit(True) if start is None else col(column) >= to_bound(start)
    return (
        start_predicate
        if end is None
        else start_predicate & (col(column) < to_bound(end))
    )


def read_period(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    name: str = "card_transactions",
) -> DataFrame:
    """Read transactions or logged predictions in the UTC date range ``[start, end)``.

    If the table is partitioned by date, partitions outside the range are pruned.
    """
    (time_column, date_column), path = _DATE_COLUMNS_BY_TABLE[name], table_path(
        data_dir, name
    )
    df = _stored(spark, data_dir, name)
    if date_column in df.columns:
        df = df.filter(_range_predicate(date_column, start, end, lit))
    return enforce_schema(df, TABLES[name], path).filter(
        _range_predicate(time_column, start, end)
    )


def save(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    rebalance: bool = True,
    **options: str | bool,
) -> None:
    """Write a DataFrame to ``path``, overwriting existing data.

    ``keep_other_partitions`` enables dynamic partition overwrite, replacing only the partitions in
    ``df``. ``rebalance`` shuffles first, so that a small partition becomes one file and a large one
    is split across tasks. It is unnecessary if the data is already clustered or has few partitions.
    """
    output_df = (
        rebalance_for_write(df, partition_by) if partition_by and rebalance else df
    )
    (
        output_df.write.format(_PROVIDERS.get(file_format, file_format))
        .mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
            **options,
        )
        .partitionBy(*partition_by)
        .save(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged."""
    save(df, path, partition_by=[partition_column], keep_other_partitions=True)


def overwrite_date_partitions(
    df: DataFrame, data_dir: str, name: str = "card_transactions"
) -> None:
    """Add or overwrite date partitions of a table read by ``read_period``. ``df`` must include its date column."""
    overwrite_partitions(
        df, table_path(data_dir, name), _DATE_COLUMNS_BY_TABLE[name][1]
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with a known schema, returning an empty DataFrame if the path is missing or has no files."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Write ``df`` as Parquet and read it back to avoid recomputation."""
    save(df, path, partition_by=partition_by, rebalance=rebalance)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def with_partition_date(df: DataFrame) -> DataFrame:
    """Add the ``tx_date`` partition column, the UTC date of the transaction."""
    return df.withColumn(DATE, utc_date(TIME))


def write_and_reload_by_date(df: DataFrame, path: str) -> DataFrame:
    """Add ``tx_date`` and call ``write_and_reload``, partitioning by that column."""
    return write_and_reload(with_partition_date(df), path, [DATE])


def load_date_range(
    spark: SparkSession,
    path: str,
    schema: StructType,
    first_date: date,
    last_date: date,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a date-partitioned table from ``first_date`` to ``last_date`` inclusive, pruning other partitions."""
    reader = spark.read.format(_PROVIDERS.get(file_format, file_format)).schema(schema)
    return reader.load(path).filter(col(DATE).between(first_date, last_date))

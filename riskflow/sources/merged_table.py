"""A date-partitioned Parquet table maintained through idempotent incremental loads.

A load rewrites only the affected partitions. Their new contents are written to a staging directory
and then copied into the table, so an interrupted load is recovered from the staged data instead of
being merged into partially updated partitions. Completed loads are recorded by ID and never applied
twice. The table is plain Parquet that any reader can open. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from riskflow.operators.cleaning import deduplicate_by_key
from riskflow.operators.reshape import rebalance_for_write, create_empty_df
from riskflow.sources.files import read_parquet_or_empty, save
from riskflow.sources.schemas import DATE
from riskflow.workspace import Location, materialized

# Partition dates as ISO strings; None represents the null partition.
Dates = set[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MergedTable:
    """An incrementally merged table at ``path``. Each merge method takes a ``load`` ID as its idempotency key.

    If daily partitions are too large to rewrite, ``date_column`` may be a string column of sub-daily periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = DATE,
    ):
        self.spark = spark
        self.schema = schema
        self.date_column = date_column
        self._root = Location(spark, path)
        self._staged = self._root / "_staged"
        self._note = self._staged / "_note.json"

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first load."""
        return read_parquet_or_empty(self.spark, self._root.path, self.schema)

    def accumulate(
        self,
        load: str,
        partial_df: DataFrame,
        keys: Sequence[str],
        merge_functions: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge a load's partial aggregates into the existing ones, using each column's merge function."""

        def merge() -> None:
            with materialized(partial_df) as source_df:
                combined_df = self._on(self._dates(source_df)).unionByName(source_df)
                agg_exprs = (
                    merge_fn(name).alias(name)
                    for name, merge_fn in merge_functions.items()
                )
                self._stage(
                    rebalance_for_write(
                        combined_df.groupBy(*keys, self.date_column).agg(*agg_exprs),
                        [self.date_column],
                    )
                )
            self._commit(load)

        self._apply(load, partial_df, merge)

    def replace(self, load: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys`` within each date partition."""

        def merge() -> None:
            if dates := self._dates(df):
                unchanged_df = self._on(dates).join(
                    df, [*keys, self.date_column], "left_anti"
                )
                self._stage(
                    rebalance_for_write(
                        unchanged_df.unionByName(df), [self.date_column]
                    )
                )
                self._commit(load)

        self._apply(load, df, merge)

    def upsert(self, load: str, df: DataFrame, key: str, version_column: str) -> None:
        """Upsert rows by ``key`` across all partitions, keeping the latest by ``version_column``.

        Ties are broken by the greatest row value. The full-table scan reads only the key column. The
        matched keys are usually few enough for Spark to broadcast, in which case only the matching
        existing rows are shuffled in full.
        """
        source_df = df.select(*self.schema.names)
        date_column = self.date_column

        def get_upserts(matched_keys: DataFrame) -> DataFrame:
            existing_df = self._on(self._dates(matched_keys)).join(
                matched_keys, key, "left_semi"
            )
            candidates_df = existing_df.withColumn("_stored", lit(True)).union(
                source_df.withColumn("_stored", lit(False))
            )
            return (
                deduplicate_by_key(candidates_df, [key], [version_column])
                .filter(~col("_stored"))
                .drop("_stored")
            )

        def merge() -> None:
            existing_keys = self.read().select(key, date_column)
            with (
                materialized(
                    existing_keys.join(
                        source_df.select(key).distinct(), key, "left_semi"
                    )
                ) as matched_keys,
                materialized(get_upserts(matched_keys)) as upserts_df,
                materialized(
                    matched_keys.join(upserts_df, key, "left_semi")
                ) as replaced_keys,
            ):
                dates = self._dates(
                    upserts_df.select(date_column).union(
                        replaced_keys.select(date_column)
                    )
                )
                unchanged_df = self._on(dates).join(replaced_keys, key, "left_anti")
                staged_df = self._stage(
                    unchanged_df.unionByName(
                        rebalance_for_write(upserts_df, [date_column])
                    )
                )
                self._commit(load, emptied=dates - self._dates(staged_df))

        self._apply(load, deduplicate_by_key(source_df, [key], [version_column]), merge)

    def _apply(
        self, load: str, initial_df: DataFrame, merge: Callable[[], None]
    ) -> None:
        """Create the table from ``initial_df`` if it does not exist; otherwise merge the load if not yet applied."""
        if not self._root.exists():
            temp_dir = self._root.draft()
            save(
                initial_df.select(*self.schema.names),
                temp_dir.path,
                partition_by=[self.date_column],
            )
            _commit_marker(temp_dir, load).touch()
            temp_dir.move_to(self._root)
            return
        self._publish_staged()
        if not _commit_marker(self._root, load).exists():
            merge()

    def _stage(self, df: DataFrame) -> DataFrame:
        """Stage the full new contents of the affected partitions. ``df`` must already be clustered by date."""
        save(df, self._staged.path)
        return read_parquet_or_empty(self.spark, self._staged.path, self.schema)

    def _commit(self, load: str, emptied: Iterable[str | None] = ()) -> None:
        """Write the manifest and publish the staged load.

        The load is committed as soon as the manifest exists, even if a later run has to publish it.
        """
        self._note.write_json({"load": load, "emptied": list(emptied)})
        self._publish_staged()

    def _publish_staged(self) -> None:
        """Copy a fully staged load into the table, unless it has already been published."""
        if not self._note.exists():
            return
        manifest = self._note.read_json()
        marker = _commit_marker(self._root, manifest["load"])
        if marker.exists():
            return
        staged_df = read_parquet_or_empty(self.spark, self._staged.path, self.schema)
        save(
            staged_df,
            self._root.path,
            partition_by=[self.date_column],
            keep_other_partitions=True,
            rebalance=False,
        )
        for partition_value in manifest["emptied"]:
            partition = (
                self._root / f"{self.date_column}={partition_value or _NULL_PARTITION}"
            )
            save(
                create_empty_df(self.spark, self.schema).drop(self.date_column),
                partition.path,
            )
        marker.touch()

    def _dates(self, df: DataFrame) -> Dates:
        dates_df = df.select(self.date_column).distinct()
        return {
            row[0]
            for row in dates_df.select(col(self.date_column).cast("string")).collect()
        }

    def _on(self, dates: Dates) -> DataFrame:
        """Read the given date partitions, pruning all others."""
        partition_column = col(self.date_column)
        data_type = self.schema[self.date_column].dataType
        predicate = partition_column.isin(
            [lit(value).cast(data_type) for value in dates if value is not None]
        )
        return self.read().filter(
            predicate | partition_column.isNull() if None in dates else predicate
        )


def _commit_marker(table: Location, load: str) -> Location:
    return table / "_loads" / load

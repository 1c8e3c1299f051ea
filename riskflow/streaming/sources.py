"""Streaming sources backed by stored tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, spark_partition_id, unix_micros
from pyspark.sql.types import StructType

from riskflow.functions.arithmetic import floor_div
from riskflow.operators.reshape import shuffle_partitions
from riskflow.sources.files import read_table, save, table_path
from riskflow.workspace import Location

MAX_BYTES_PER_BATCH = 64 * 2**30
BATCH_ROWS_SETTING = "spark.riskflow.orderedBatchRows"
BATCH_ROWS_PER_STATE_PARTITION = 500_000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a declared table as a file stream, limited to ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(read_table(spark, data_dir, table_name).schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


class ArrivalQueue:
    """Feeds rows to a stream in arrival order, as required by consumers that use a watermark.

    A file stream is ordered by file modification time, not row time, so a backlog could advance the
    watermark past unread rows. The queue stages a backlog as *loads*: micro-batch-sized partitions
    covering consecutive arrival time ranges, which move to the landing directory one by one.
    It holds one backlog at a time and deletes each load staged by this instance once it is consumed.
    """

    def __init__(
        self,
        spark: SparkSession,
        queue_dir: str,
        schema: StructType,
        arrival_col: str = "ingested_at",
    ):
        self.spark = spark
        self.schema = schema
        self.arrival = arrival_col
        self._folder = Location(spark, queue_dir)
        self._laid_out_here: int | None = None

    def _waiting(self, backlog_id: int) -> Location:
        """Return the staging directory. Two alternate, so a retry can still read the previous backlog's metadata."""
        return self._folder / f"waiting_{backlog_id % 2}"

    def _note(self, backlog_id: int) -> dict:
        metadata_file = self._waiting(backlog_id) / "_note.json"
        return metadata_file.read_json() if metadata_file.exists() else {}

    def latest_arrival_before(self, backlog_id: int) -> int | None:
        """Return the arrival time high-water mark of all earlier backlogs, in microseconds."""
        return self._note(backlog_id - 1).get("latest_arrival")

    def add(self, df: DataFrame, backlog_id: int) -> None:
        """Stage the next backlog unless already staged. It is range-partitioned only if it exceeds one micro-batch."""
        if self._note(backlog_id).get("backlog") == backlog_id:
            return
        high_water_mark = greatest(
            F.max(unix_micros(self.arrival)),
            lit(self.latest_arrival_before(backlog_id)),
        )
        row_count, latest_arrival = df.agg(count("*"), high_water_mark).first()
        files_per_load = shuffle_partitions(self.spark)
        rows_per_batch = int(
            self.spark.conf.get(
                BATCH_ROWS_SETTING, str(BATCH_ROWS_PER_STATE_PARTITION * files_per_load)
            )
        )
        num_loads = math.ceil(row_count / rows_per_batch)
        load_id = lit(0)
        if num_loads > 1:
            # Break ties by input partition ID so that many rows with the same timestamp can still be split.
            df = df.withColumn("_origin", spark_partition_id())
            df = df.repartitionByRange(
                num_loads * files_per_load, self.arrival, "_origin"
            )
            load_id = floor_div(spark_partition_id(), files_per_load)
        staged_df = df.select(*self.schema.names, load_id.alias("load"))
        save(
            staged_df,
            self._waiting(backlog_id).path,
            partition_by=["load"],
            rebalance=False,
        )
        (self._waiting(backlog_id) / "_note.json").write_json(
            {"backlog": backlog_id, "latest_arrival": latest_arrival}
        )
        self._laid_out_here = backlog_id

    def landings(self, backlog_id: int) -> Iterator[DataFrame]:
        """Move each staged load to the landing directory and yield the stream.

        The caller must consume the stream before advancing the iterator. After a restart, the stream is
        first yielded as is, in case a load was moved but not processed.
        """
        staging_dir = self._waiting(backlog_id)
        landing_dir = self._folder / "landed"
        owns_backlog = self._laid_out_here == backlog_id
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            f"{landing_dir.path}/*"
        )
        if not owns_backlog and landing_dir.names():
            yield stream_df
        for load_id in sorted(
            int(name.removeprefix("load="))
            for name in staging_dir.names()
            if name.startswith("load=")
        ):
            load_dir = landing_dir / f"{backlog_id}-{load_id}"
            (staging_dir / f"load={load_id}").move_to(load_dir)
            yield stream_df
            if owns_backlog:
                load_dir.remove()

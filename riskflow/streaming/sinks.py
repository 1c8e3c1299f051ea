"""Restart-safe streaming sinks.

``parquet_append_writer`` and ``for_each_batch`` return an unstarted writer to pass to ``run_stream``.
Each sink stores its checkpoint in ``<path>_progress``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from riskflow.sources.files import save
from riskflow.workspace import scratch_scope


def _checkpointed_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{path}_progress")


def parquet_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends to a Parquet table, with exactly-once semantics via its commit log."""
    return _checkpointed_writer(stream_df, path).format("parquet").option("path", path)


def for_each_batch(
    stream_df: DataFrame,
    path: str,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``batch_handler`` with each micro-batch and its ID.

    A failed batch is retried with the same data and ID. Scratch tables are deleted after each batch,
    so they do not accumulate in a long-running stream.
    """
    return (
        _checkpointed_writer(stream_df, path)
        .outputMode(mode)
        .foreachBatch(scratch_scope()(batch_handler))
    )


def save_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own partitions of a table. Retrying the batch overwrites those partitions."""
    if partition_by:
        batch_df = df.withColumn("batch", lit(batch_id))
        save(
            batch_df,
            path,
            partition_by=[*partition_by, "batch"],
            keep_other_partitions=True,
        )
    else:
        save(df, f"{path}/batch={batch_id}")


def run_stream(writer: DataStreamWriter, trigger_seconds: float | None = None) -> None:
    """Process all available input and return or, if ``trigger_seconds`` is set, run at that interval until stopped."""
    trigger = (
        {"availableNow": True}
        if trigger_seconds is None
        else {"processingTime": f"{trigger_seconds:f} seconds"}
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Storage for job outputs and intermediate tables.

Everything is stored on the file system configured in ``spark.checkpoint.dir``, so intermediate
results survive executor loss.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_finished(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker from a Spark write or ``mark_finished``."""
        return (self / "_SUCCESS").exists()

    def mark_finished(self) -> None:
        (self / "_SUCCESS").touch()

    def touch(self) -> None:
        self._files.create(self._hadoop_path).close()

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )

    def draft(self) -> Location:
        """Return a unique sibling path for staging a complete write before moving it here."""
        return Location(self.spark, f"{self.path.rstrip('/')}.{uuid.uuid4().hex}.draft")

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created in the current run."""
        self._files.delete(self._hadoop_path, True)

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        staging_file = self.draft()
        stream = self._files.create(staging_file._hadoop_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        staging_file.move_to(self)

    def read_json(self) -> Any:
        stream = self._files.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


_scratch_scope: ContextVar[list[Location] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def job_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/riskflow/output-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_scratch(
    rows: DataFrame, compression: str | None = None
) -> tuple[Location, DataFrame]:
    spark = rows.sparkSession
    scratch_dir = Location(
        spark, f"{shared_folder(spark)}/riskflow/scratch-{uuid.uuid4().hex}"
    )
    rows.write.parquet(scratch_dir.path, compression=compression)
    return scratch_dir, spark.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back, so it is computed only once.

    This truncates lineage like a checkpoint, but also enables column pruning and gives the planner
    accurate size statistics. The table is deleted when the ``scratch_scope`` or the application exits.
    """
    scratch_dir, materialized_df = _write_scratch(rows, compression)
    if (scratch_dirs := _scratch_scope.get()) is None:
        scratch_dir._files.deleteOnExit(scratch_dir._hadoop_path)
    else:
        scratch_dirs.append(scratch_dir)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch tables that ``materialize`` created within the block."""
    scratch_dirs: list[Location] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so that long-running streams do not accumulate tables."""
    scratch_dir, materialized_df = _write_scratch(rows, compression)
    try:
        yield materialized_df
    finally:
        scratch_dir.remove()

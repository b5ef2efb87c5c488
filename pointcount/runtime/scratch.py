"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the planner accurate size
statistics. Use ``scratch_space`` for tables needed only during a computation, and ``materialize``
for tables that its result still depends on.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointcount.runtime import storage
from pointcount.runtime.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files are only cleaned up after JVM garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pointcount-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique checkpoint subdirectory that is deleted when the application exits."""
    path = storage.join(
        shared_folder(spark), f"pointcount-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = storage.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _materialize(
    df: DataFrame, path: str, read_as: StructType | None, **options: str
) -> DataFrame:
    df.write.mode("append").options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(read_as or df.schema).parquet(path)


def materialize(
    df: DataFrame, purpose: str, read_as: StructType | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are kept until the application exits."""
    return _materialize(df, create_scratch_dir(df.sparkSession, purpose), read_as)


class Workspace:
    """Manages uniquely named tables under ``root``. Only deletes paths that it allocated."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._own: set[str] = set()
        self._folder_of: dict[DataFrame, str] = {}

    def folder(self, purpose: str) -> str:
        """Allocate a unique directory path for the caller to write to."""
        path = storage.join(self.root, f"{purpose}-{uuid.uuid4().hex}")
        self._own.add(path)
        return path

    def store(
        self,
        df: DataFrame,
        purpose: str,
        read_as: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        """Write ``df`` to Parquet with the given writer ``options`` and read it back."""
        path = self.folder(purpose)
        table = _materialize(df, path, read_as, **options)
        self._folder_of[table] = path
        return table

    def release(self, *tables: DataFrame | str) -> None:
        """Delete tables or paths that are no longer read, skipping any this workspace does not own."""
        for table in tables:
            path = table if isinstance(table, str) else self._folder_of.pop(table, None)
            if path in self._own:
                self._own.remove(path)
                _delete_scratch_dir(self.spark, path)


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Eager shuffle cleanup is on by default within it."""
    root = create_scratch_dir(spark, purpose)
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield Workspace(spark, root)
    finally:
        _delete_scratch_dir(spark, root)


def _delete_scratch_dir(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = storage.get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)

"""Bucketed Parquet tables for indexes and models. Joins on the bucket key do not shuffle them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pointcount.runtime import storage
from pointcount.runtime.scratch import Workspace

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Rows can be megabytes wide, so the writer must check the page size after every row.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog entry.

    The table is dropped on exit. It is external, so its files are retained.
    """
    name = f"pointcount_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketedTables:
    """Tables in a workspace that share a bucket ``key`` and a number of ``buckets``."""

    space: Workspace
    key: str
    buckets: int

    @property
    def count(self) -> int:
        """The number of buckets, clamped to the range Spark allows."""
        return min(max(self.buckets, 1), MAX_BUCKETS)

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each partition holds one bucket."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, purpose: str) -> str:
        """Write a bucket-aligned DataFrame, one file per bucket, and return the new table name."""
        path = self.space.folder(purpose)
        with _temp_table_name(self.space.spark) as name:
            writer = df.write.format("parquet").options(**WIDE_ROW_WRITE_OPTIONS)
            writer.bucketBy(self.count, self.key).saveAsTable(
                name, path=self._uri(path)
            )
        return path.rpartition("/")[2]

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table with its bucketing metadata available to the query planner."""
        spark = self.space.spark
        location = self._uri(storage.join(self.space.root, table))
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {location!r}"
            )
            return spark.table(name)

    def release(self, *tables: str) -> None:
        """Delete superseded tables if this run wrote them."""
        self.space.release(*(storage.join(self.space.root, table) for table in tables))

    def _uri(self, path: str) -> str:
        return storage.qualify_path(self.space.spark, path)


def _list_state_files(workspace: Workspace) -> list[str]:
    return storage.glob_paths(
        workspace.spark, storage.join(workspace.root, "state-*.json")
    )


def load_state(workspace: Workspace) -> dict | None:
    """Return the latest committed workspace state, or None if there is none."""
    for path in reversed(_list_state_files(workspace)):
        text = storage.read_text(workspace.spark, path)
        if text.endswith("\n"):
            return json.loads(text)
    return None


def save_state(workspace: Workspace, state: dict) -> None:
    """Commit a new state. A crash before the commit leaves the previous state and tables active."""
    path = storage.join(
        workspace.root, f"state-{len(_list_state_files(workspace)):09d}.json"
    )
    storage.write_text(workspace.spark, path, json.dumps(state) + "\n")

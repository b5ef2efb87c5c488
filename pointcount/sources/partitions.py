"""Crash-safe partition rewrites for Parquet tables.

New partitions are written once to a hidden staging directory inside the table, then swapped with
the old partitions. Each rewrite first completes any interrupted swap. Old partitions are retained
under ``_rewrites`` until the table's owner deletes them. Requires a single writer per table and
a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointcount.runtime import storage
from pointcount.sources.tables import read_table, write_table

_STAGING_DIR = "_rewrites"
_STAGED = "_STAGED"
_FINISHED = "_FINISHED"


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a single ``column`` and updated by overwriting entire partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table."""
        return read_table(self.spark, self.path, self.schema)

    def rewrite(
        self,
        partition_filter: Column,
        change: Callable[[DataFrame], DataFrame],
        name: str | None = None,
    ) -> None:
        """Apply ``change`` to the partitions matching ``partition_filter`` and overwrite them.

        ``change`` must not produce rows outside these partitions or leave any of them empty.
        Passing a ``name`` makes the rewrite idempotent.
        """
        self._check_layout()
        self.recover()
        staging_dir = self._folder(name or uuid.uuid4().hex)
        if storage.exists(self.spark, storage.join(staging_dir, _FINISHED)):
            return
        updated_df = change(self.read().filter(partition_filter))
        write_table(
            updated_df, storage.join(staging_dir, "new"), [self.column], self.sort_by
        )
        storage.write_text(self.spark, storage.join(staging_dir, _STAGED), "")
        self._swap_in(staging_dir)

    def recover(self) -> None:
        """Complete any interrupted partition swap."""
        for name in self._marked(_STAGED) - self._marked(_FINISHED):
            self._swap_in(self._folder(name))

    def finished_rewrites(self) -> set[str]:
        """Return the names of applied rewrites. Raise if a staged rewrite is unfinished."""
        finished = self._marked(_FINISHED)
        if self._marked(_STAGED) - finished:
            raise RuntimeError(
                f"A rewrite of {self.path} was interrupted; run it again first"
            )
        return finished

    def mark_finished(self, names: set[str]) -> None:
        """Mark rewrites as already applied, for example after copying a rewritten table."""
        for name in names:
            storage.write_text(
                self.spark, storage.join(self._folder(name), _FINISHED), ""
            )

    def _folder(self, name: str) -> str:
        return storage.join(self.path, _STAGING_DIR, name)

    def _marked(self, marker: str) -> set[str]:
        return set(
            storage.list_dirs_with_marker(
                self.spark, storage.join(self.path, _STAGING_DIR), marker
            )
        )

    def _check_layout(self) -> None:
        for name in storage.list_dir(self.spark, self.path):
            if not name.startswith(("_", ".", f"{self.column}=")):
                raise ValueError(
                    f"{self.path} is not partitioned by {self.column}: it has {name}"
                )

    def _swap_in(self, staging_dir: str) -> None:
        for name in storage.list_dir(self.spark, storage.join(staging_dir, "new")):
            if name.startswith(f"{self.column}="):
                target_path = storage.join(self.path, name)
                if storage.exists(self.spark, target_path):
                    storage.move(
                        self.spark, target_path, storage.join(staging_dir, "old", name)
                    )
                storage.move(
                    self.spark, storage.join(staging_dir, "new", name), target_path
                )
        storage.write_text(self.spark, storage.join(staging_dir, _FINISHED), "")

"""Streaming ingestion of CSV sheets, where a corrected file replaces its previous version."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from pointcount.runtime import storage
from pointcount.runtime.session import run_concurrently
from pointcount.schema import (
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    SHEET_DELIVERY_SCHEMA,
    WATCHLIST,
    select_fields,
)
from pointcount.sources.deliveries import get_latest_by_file_name
from pointcount.sources.records import get_accepted_rows, get_rejected_records
from pointcount.sources.sheet_files import parse_sheet_files
from pointcount.streaming import runner
from pointcount.streaming.tables import AppendTable, CompactingTable, UpsertTable

_FILE_SCHEMA = StructType(
    [
        *select_fields(SHEET_DELIVERY_SCHEMA, ["file_name", "file_id", "received_at"]),
        StructField("deliveries", LongType()),
    ]
)
_ROW_SCHEMA = StructType([SHEET_DELIVERY_SCHEMA["file_id"], *RAW_SCHEMA])


class SheetStore:
    """Storage for the rows of each file name's latest delivery, plus rejected records.

    Rows are stored under their delivery's ``file_id``, and ``files`` maps each file name to its
    latest delivery. Updating that entry atomically replaces all rows for the file name.
    Superseded rows are dropped during compaction.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.files = UpsertTable(
            spark, storage.join(output, "files"), _FILE_SCHEMA, ["file_name"]
        )
        self.quarantine = AppendTable(
            spark, storage.join(output, "quarantine"), QUARANTINE_SCHEMA
        )
        self._rows = CompactingTable(spark, storage.join(output, "rows"), _ROW_SCHEMA)

    def upsert(self, deliveries: DataFrame, batch_id: int) -> None:
        """Upsert a batch of deliveries. Stale ones are counted but never replace newer rows."""
        incoming_files = get_latest_by_file_name(deliveries).persist()
        existing_files = self.files.read(before=batch_id)
        matched_files = existing_files.join(incoming_files, "file_name", "left_semi")
        latest_files = get_latest_by_file_name(
            incoming_files.unionByName(matched_files)
        ).persist()
        records = parse_sheet_files(deliveries).persist()
        rows = get_accepted_rows(records).join(latest_files, "file_id", "left_semi")

        def drop_superseded_rows(stored_rows: DataFrame) -> DataFrame:
            active_files = existing_files.join(
                incoming_files, "file_name", "left_anti"
            ).unionByName(latest_files)
            return stored_rows.join(active_files, "file_id", "left_semi")

        # Keep rejected records from every delivery so the quarantine is independent of arrival order.
        write_tasks = [
            partial(self._rows.store, rows, batch_id, drop_superseded_rows),
            partial(self.quarantine.append, get_rejected_records(records), batch_id),
        ]
        try:
            run_concurrently(deliveries.sparkSession, write_tasks)
            self.files.upsert(latest_files, batch_id)
        finally:
            for cached_df in (records, latest_files, incoming_files):
                cached_df.unpersist()

    def read(self) -> DataFrame:
        """Return the current rows with ``file_id``, the raw columns and ``file_name``."""
        files, rows = self._snapshot()
        return rows.join(files.select("file_id", "file_name"), "file_id")

    def summary(self) -> DataFrame:
        """Return each file name's latest delivery and its delivery, row and watchlist row counts."""
        files, rows = self._snapshot()
        counts = rows.groupBy("file_id").agg(
            F.count("*").alias("stored_rows"),
            F.count_if(WATCHLIST).alias("watchlist_rows"),
        )
        file_stats = files.join(counts, "file_id", "left").fillna(0)
        return file_stats.select(*_FILE_SCHEMA.names, "stored_rows", "watchlist_rows")

    def _snapshot(self) -> tuple[DataFrame, DataFrame]:
        """Read files and rows as of the same batch, even if the next batch's rows already exist."""
        batch_count = self.files.batch_count()
        return self.files.read(before=batch_count), self._rows.versions(batch_count).to(
            _ROW_SCHEMA
        )


def start_loading(deliveries: DataFrame, output: str, **options) -> StreamingQuery:
    """Stream into the :class:`SheetStore` at ``output``, passing ``options`` to ``runner.start``."""
    store = SheetStore(deliveries.sparkSession, output)
    return runner.start(deliveries, store.upsert, output, **options)

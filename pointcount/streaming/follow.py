"""Run a streaming job against a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from pointcount.runtime import storage
from pointcount.schema import SHEET_DELIVERY_SCHEMA, SHEET_SCHEMAS
from pointcount.sources.tables import read_units
from pointcount.streaming import cleaning, deliveries, figures
from pointcount.streaming.inputs import read_stream

_SINGLE_INPUT_JOBS = {
    "deliveries": (deliveries.start_loading, SHEET_DELIVERY_SCHEMA),
    "daily-volume": (figures.start_daily_volume, figures.DAILY_VOLUME_INPUT_SCHEMA),
    "unit-kpis": (figures.start_unit_kpis, figures.UNIT_KPIS_INPUT_SCHEMA),
    "watchlist-register": (
        figures.start_watchlist_register,
        figures.WATCHLIST_REGISTER_INPUT_SCHEMA,
    ),
}

STREAM_JOBS = ("clean", *_SINGLE_INPUT_JOBS)


def follow_folder(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    units: str | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
    date_formats: Sequence[str] = (),
) -> None:
    """Run a streaming job on the Parquet files in a landing folder, resuming from its checkpoint.

    The ``clean`` job reads the subfolders ``forest`` and ``grassland``. Without an ``interval``,
    the call returns once all available files have been processed.
    """
    options = {"interval": interval, "state_partitions": state_partitions}
    if job == "clean":
        sheet_streams = {
            habitat: read_stream(spark, storage.join(source, habitat.lower()), schema)
            for habitat, schema in SHEET_SCHEMAS.items()
        }
        unit_names = read_units(spark, units)
        query = cleaning.start_cleaning(
            sheet_streams, unit_names, output, date_formats, **options
        )
    else:
        start_job, schema = _SINGLE_INPUT_JOBS[job]
        query = start_job(read_stream(spark, source, schema), output, **options)
    query.awaitTermination()

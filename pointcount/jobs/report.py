"""Resumable pipeline that builds all report datasets from raw sheets."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.jobs import cleaning
from pointcount.jobs.results import ANALYSES, CHARTS, build_chart_tables, run_analyses
from pointcount.runtime import storage
from pointcount.runtime.session import run_concurrently
from pointcount.schema import HABITAT

# Marker file in each stage's folder, holding the input fingerprint of its last successful run.
COMPLETION_MARKER = "_FINISHED"


def _fingerprint_inputs(
    spark: SparkSession,
    sheets: Mapping[str, str],
    units: str | None,
    date_formats: Sequence[str],
) -> str:
    """Return a fingerprint of the input files and settings. Only file metadata is read."""
    paths = [path for path in (*sheets.values(), units) if path]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest_df = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    )
    settings = {
        "sheets": dict(sheets),
        "units": units,
        "date_formats": list(date_formats),
    }
    return json.dumps({**settings, "files": digest_df.first()})


def _run_stage(
    spark: SparkSession,
    inputs: str,
    folder: str,
    job: Callable,
    datasets: Iterable[str],
) -> None:
    """Run ``job`` unless ``folder`` already holds complete output for the same inputs."""
    marker_path = storage.join(folder, COMPLETION_MARKER)
    all_complete = all(
        storage.is_complete(spark, storage.join(folder, name)) for name in datasets
    )
    if all_complete and storage.read_text(spark, marker_path) == inputs:
        return
    # Clear the marker first so a crash cannot leave a mix of old and new datasets marked complete.
    storage.write_text(spark, marker_path, "")
    job(folder)
    storage.write_text(spark, marker_path, inputs)


def habitat_comparison(spark: SparkSession, analyses: str) -> DataFrame:
    """Build the report's main table by joining the saved diversity and weather analyses."""
    diversity_df = spark.read.parquet(storage.join(analyses, "diversity_by_habitat"))
    weather_df = spark.read.parquet(storage.join(analyses, "env_conditions_summary"))
    return diversity_df.join(weather_df, HABITAT).select(
        HABITAT,
        "total_observations",
        "unique_species",
        "admin_units",
        "avg_temp",
        "avg_humidity",
    )


def sheets_to_report(
    spark: SparkSession,
    sheets: Mapping[str, str],
    output: str,
    units: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write clean data, analyses and chart tables to ``output``; return the habitat comparison.

    A rerun after an interruption skips completed stages, as long as the input files are
    unchanged and the stage's datasets are still complete.
    """
    run_stage = partial(
        _run_stage, spark, _fingerprint_inputs(spark, sheets, units, date_formats)
    )
    clean_dir, analyses_dir, charts_dir = (
        storage.join(output, n) for n in ("clean", "analyses", "charts")
    )
    table = storage.join(clean_dir, cleaning.TABLE)
    options = {"units": units, "date_formats": date_formats}
    cleaning_job = partial(cleaning.build_clean_table, spark, sheets, **options)
    run_stage(clean_dir, cleaning_job, (cleaning.TABLE, cleaning.CSV, cleaning.SUMMARY))
    run_concurrently(
        spark,
        [
            partial(
                run_stage, analyses_dir, partial(run_analyses, spark, table), ANALYSES
            ),
            partial(
                run_stage, charts_dir, partial(build_chart_tables, spark, table), CHARTS
            ),
        ],
    )
    return habitat_comparison(spark, analyses_dir)

"""Read and write Parquet, the primary storage format for cleaned observations and results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointcount.functions.columns import quoted
from pointcount.runtime import storage
from pointcount.runtime.session import create_literal_df, run_concurrently
from pointcount.schema import (
    BIRD_COLUMNS,
    CLEAN_SCHEMA,
    HABITAT,
    PLOT,
    SELECTION_SCHEMA,
    UNIT,
    UNIT_SCHEMA,
)
from pointcount.sources.csv_files import read_csv, write_csv
from pointcount.vocabulary import DEFAULT_UNIT_NAMES

# Data is loaded and corrected one year at a time. Within each year, records are clustered by unit
# and sorted, which improves compression and enables data skipping on habitat and unit.
OBSERVATION_PARTITION = "year"
OBSERVATION_ORDER = (HABITAT, UNIT, PLOT, "date")

# Stored records expand about 50x when decoded. When a scan feeds a sorted write directly, input
# partitions must be small enough to sort in memory. This also applies to shuffles, which sort
# their input when there are more than 200 partitions.
SORT_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, which also works for empty tables."""
    return spark.read.schema(schema).parquet(path).to(schema)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of cleaned observations."""
    return read_table(spark, path, CLEAN_SCHEMA)


def read_selections(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved dashboard filter selections."""
    return read_table(spark, path, SELECTION_SCHEMA)


def read_units(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the unit lookup table, or return the built-in defaults if no path is given."""
    if path is None:
        return create_literal_df(spark, DEFAULT_UNIT_NAMES.items(), UNIT_SCHEMA)
    return read_table(spark, path, UNIT_SCHEMA)


def read_sheets(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read each habitat's raw sheet table, inferring its schema."""
    return {habitat: spark.read.parquet(path) for habitat, path in paths.items()}


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table and read it back.

    Rows are only sorted within each task, so a skewed partition value stays spread across tasks.
    """
    storage.ensure_safe_to_overwrite(df, path)
    output_df = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
    (
        output_df.write.mode("overwrite")
        .options(**storage.SUCCESS_MARKER_OPTIONS)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return read_table(df.sparkSession, path, df.schema.toNullable())


def move_visit_columns_first(df: DataFrame) -> DataFrame:
    """Move visit-level columns ahead of bird-level columns to improve shuffle compression."""
    bird_columns = [name for name in BIRD_COLUMNS if name in df.columns]
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name not in bird_columns),
        *bird_columns,
    )


def rebalance_by_unit(df: DataFrame) -> DataFrame:
    """Rebalance by year, habitat and unit. Adaptive query execution splits skewed partitions."""
    return df.hint("rebalance", OBSERVATION_PARTITION, HABITAT, UNIT)


def write_observations(df: DataFrame, path: str, gathered: bool = False) -> DataFrame:
    """Overwrite a table of cleaned observations and read it back.

    Set ``gathered`` to skip the shuffle when rows are already clustered by year and unit.
    """
    clustered_df = df if gathered else rebalance_by_unit(df)
    return write_table(clustered_df, path, [OBSERVATION_PARTITION], OBSERVATION_ORDER)


def _write_csv_result(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


_RESULT_WRITERS = {"parquet": write_table, "csv": _write_csv_result}
RESULT_FORMATS = tuple(_RESULT_WRITERS)


def write_results(
    results: Mapping[str, DataFrame], root: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the results concurrently, each to ``root/<name>``, and read them back."""
    if file_format not in RESULT_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {RESULT_FORMATS}"
        )
    if not results:
        return {}
    writer = _RESULT_WRITERS[file_format]
    spark = next(iter(results.values())).sparkSession
    write_jobs = [
        partial(writer, df, storage.join(root, name)) for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, write_jobs), strict=True))

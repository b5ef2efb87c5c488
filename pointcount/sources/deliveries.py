"""Load delivered files as a table: ``file_id, file_name, location_type, received_at, content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointcount.runtime import storage
from pointcount.schema import HABITAT
from pointcount.sources.tables import read_table
from pointcount.vocabulary import HABITATS


def _relative_path(base_dir: str, path: Column) -> Column:
    """Return ``path`` relative to ``base_dir``, or unchanged if it is outside that directory."""
    is_subpath = path.startswith(f"{base_dir}/")
    return F.when(is_subpath, F.substr(path, F.lit(len(base_dir) + 2))).otherwise(path)


def _infer_habitat_from_path(path: Column) -> Column:
    """Infer the habitat from the innermost matching directory, or else a word in the file name."""
    habitat_pattern = "|".join(HABITATS)
    dir_match = F.regexp_extract(path, rf"(?is).*(?<![^/])({habitat_pattern})/", 1)
    file_match = F.regexp_extract(
        path, rf"(?is).*(?<![a-z])({habitat_pattern})(?![a-z])[^/]*\z", 1
    )
    error_message = F.concat(F.lit("No habitat was given and none is named in "), path)
    habitat = F.when(dir_match != "", dir_match).when(file_match != "", file_match)
    return F.initcap(habitat.otherwise(F.raise_error(error_message)))


def read_deliveries(
    spark: SparkSession,
    path: str,
    suffix: str,
    schema: StructType,
    habitat: str | None = None,
) -> DataFrame:
    """Read a delivery table if ``path`` ends in ``.parquet``, otherwise a directory of files.

    Directories are searched recursively for files ending in ``suffix`` (case-insensitive). Files
    are assigned to ``habitat`` if given. Otherwise the habitat is inferred from each path, such as
    ``forest/OAKS.csv`` or ``Counts_FOREST.XLSX``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, schema)
    suffix_glob = "".join(f"[{char.lower()}{char.upper()}]" for char in suffix)
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=f"*.{suffix_glob}")
        .load(path)
    )
    file_path = F.col("path")
    root = storage.qualify_path(spark, path)
    # Include the root directory's name in habitat inference, but exclude its ancestors.
    inference_path = _relative_path(root.rpartition("/")[0], file_path)
    return files_df.select(
        F.xxhash64(file_path).alias("file_id"),
        _relative_path(root, file_path).alias("file_name"),
        (F.lit(habitat) if habitat else _infer_habitat_from_path(inference_path)).alias(
            HABITAT
        ),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").cast(schema["content"].dataType),
    )


def get_latest_by_file_name(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` and ``received_at`` and the delivery count per ``file_name``.

    Ties on ``received_at`` are broken by the highest ``file_id``. An existing ``deliveries``
    count column is summed, so partial results can be merged.
    """
    count = F.sum("deliveries") if "deliveries" in deliveries.columns else F.count("*")
    latest = F.max(F.struct("received_at", "file_id"))
    return deliveries.groupBy("file_name").agg(
        latest["file_id"].alias("file_id"),
        latest["received_at"].alias("received_at"),
        count.alias("deliveries"),
    )


def filter_current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by file name, keeping the latest.

    File content is excluded from the aggregation and only anti-joined to the small set of
    superseded IDs. This avoids skew when the same file name is delivered many times.
    """
    ids_df = deliveries.select("file_id")
    superseded_df = ids_df.join(
        get_latest_by_file_name(deliveries), "file_id", "left_anti"
    )
    return deliveries.join(superseded_df, "file_id", "left_anti")

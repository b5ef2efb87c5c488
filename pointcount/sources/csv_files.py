"""CSV I/O compatible with spreadsheets and pandas: a header row, doubled quotes and no trimming.

Nulls, NaNs and empty strings are all written as empty fields, so all are read back as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointcount.functions.columns import quoted
from pointcount.operators.reconcile import nans_to_nulls
from pointcount.runtime import storage
from pointcount.runtime.session import create_literal_df

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
MAX_RECORDS_PER_FILE = 500_000

# An uncompressed full-table export is about 30 times the size of its Parquet files.
WHOLE_TABLE_COMPRESSION = "gzip"

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Overwrite a CSV dataset, writing a header row in every file."""
    storage.ensure_safe_to_overwrite(df, path)
    # Cast timestamps to strings so fractional seconds are written only when nonzero.
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = df.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in ntz_columns}
    )
    (
        nans_to_nulls(output_df)
        .write.mode("overwrite")
        .options(
            **_DIALECT, **storage.SUCCESS_MARKER_OPTIONS, header=True, emptyValue=""
        )
        .options(
            maxRecordsPerFile=MAX_RECORDS_PER_FILE, partitionOverwriteMode="static"
        )
        .partitionBy(*partition_by)
        .csv(path, compression=compression)
    )


def add_empty_partitions(
    expected_df: DataFrame, key: str, path: str, header: Sequence[str]
) -> None:
    """Write a header-only file for each partition in ``expected_df`` that the dataset is missing.

    ``key`` is the numeric partition column. Existing partitions are discovered from directory
    names, without reading any data.
    """
    spark = expected_df.sparkSession
    partition_dirs = storage.glob_paths(spark, storage.join(path, f"{key}=*"))
    existing_df = create_literal_df(
        spark, [[int(d.rpartition("=")[2])] for d in partition_dirs], f"{key} bigint"
    )
    headers_df = expected_df.join(existing_df, key, "left_anti").select(
        key, *(F.lit(n).alias(n) for n in header)
    )
    headers_df.write.mode("append").options(**_DIALECT).partitionBy(key).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV dataset using ``schema``. A header mismatch or malformed value fails the job."""
    return (
        spark.read.schema(schema)
        .options(
            **_DIALECT,
            header=True,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path)
    )

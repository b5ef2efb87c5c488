"""Change detection between a redelivered file and the version it overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.schema import RAW_SCHEMA


def build_delivery_history(deliveries: DataFrame) -> DataFrame:
    """Return deliveries of repeated file names with ``previous_file_id`` and ``next_file_id``."""
    version_window = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    return deliveries.select(
        "file_id",
        "file_name",
        F.lag("file_id").over(version_window).alias("previous_file_id"),
        F.lead("file_id").over(version_window).alias("next_file_id"),
    ).dropna("all", subset=["previous_file_id", "next_file_id"])


def compare_versions(records: DataFrame, history: DataFrame) -> DataFrame:
    """Count each distinct record in a redelivery (``now``) and its prior version (``before``)."""
    redelivery_id_expr = "if(previous_file_id IS NULL, NULL, file_id)"
    stack_expr = f"stack(2, {redelivery_id_expr}, 0, 1, next_file_id, 1, 0) AS (file_id, before, now)"
    return (
        records.join(history, "file_id")
        .selectExpr(stack_expr, *RAW_SCHEMA.names)
        .filter(F.col("file_id").isNotNull())
        .groupBy("file_id", *RAW_SCHEMA.names)
        .agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    )


def changed_records(version_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return full added and removed records with their ``change`` type and number of ``copies``."""
    return (
        version_counts.filter("before != now")
        .join(history, "file_id")
        .selectExpr(
            "file_id",
            "file_name",
            "previous_file_id",
            "if(now > before, 'added', 'removed') AS change",
            "abs(now - before) AS copies",
            *RAW_SCHEMA.names,
        )
    )


def change_counts(version_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows per redelivery, and flag the current version."""
    unchanged_count = F.least("before", "now")
    count_exprs = {
        "rows_kept": unchanged_count,
        "rows_added": F.col("now") - unchanged_count,
        "rows_removed": F.col("before") - unchanged_count,
    }
    totals = version_counts.groupBy("file_id").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
    redeliveries = history.filter(F.col("previous_file_id").isNotNull())
    summary = redeliveries.join(totals, "file_id", "left").fillna(0, list(count_exprs))
    return summary.withColumn("is_current", F.col("next_file_id").isNull()).drop(
        "next_file_id"
    )

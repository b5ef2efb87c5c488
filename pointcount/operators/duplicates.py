"""Deduplication of rows that are equal in every column, including nulls.

All operators use hash aggregation, so partial aggregation removes duplicates within each task
before the shuffle, however frequent a row is.

Rows to be stored are compared on all columns. Reports need only one or two columns and shuffle a
128-bit digest in place of the rest. For a trillion rows, the probability of any digest collision
is below one in a billion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.functions.columns import ColumnOrName, quoted
from pointcount.operators.aggregates import row_count, tally

# At about 40 columns, deduplicating and sorting this many rows takes a few hundred MB of memory.
ROWS_PER_RANGE = 200_000

_DIGEST_COLUMNS = ("_digest_high", "_digest_low")
_ROW_HASH = "_row_hash"
_SAMPLES_PER_RANGE = 200


def _compute_row_digests(
    df: DataFrame, keep_columns: Sequence[ColumnOrName]
) -> DataFrame:
    names = [quoted(name) for name in df.columns]
    # xxhash64 skips nulls, so include the null positions in the digest explicitly.
    null_mask_hash = F.expr(
        f"xxhash64({', '.join(f'{name} IS NULL' for name in names)})"
    )
    digest_columns = [
        F.expr(f"xxhash64({seed}, _gaps, {', '.join(names)})").alias(digest_name)
        for seed, digest_name in enumerate(_DIGEST_COLUMNS)
    ]
    return df.withColumn("_gaps", null_mask_hash).select(*digest_columns, *keep_columns)


def _repartition_by_balanced_ranges(
    hashed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Range-partition by ``columns``, using the row hash to split skewed keys.

    A sample determines the partition count and identifies heavily duplicated rows, which are
    deduplicated first to avoid skew. Sampling affects only partitioning, not which rows are kept.
    """
    sample_counts = (
        hashed.sample(_SAMPLES_PER_RANGE / ROWS_PER_RANGE, seed=0)
        .groupBy(_ROW_HASH)
        .count()
    )
    is_frequent = F.col("count") > _SAMPLES_PER_RANGE / 2
    frequent_hashes, infrequent_count = sample_counts.agg(
        F.collect_list(F.when(is_frequent, F.col(_ROW_HASH))),
        F.sum(F.when(~is_frequent, F.col("count"))),
    ).first()
    if frequent_hashes:
        is_skewed = F.col(_ROW_HASH).isin(frequent_hashes)
        hashed = hashed.filter(~is_skewed).union(hashed.filter(is_skewed).distinct())
    parallelism = hashed.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil((infrequent_count or 0) / _SAMPLES_PER_RANGE), parallelism
    )
    return hashed.repartitionByRange(num_partitions, *map(quoted, columns), _ROW_HASH)


def drop_exact_duplicates(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows on all columns.

    With ``partition_by``, the deduplication shuffle also produces balanced range partitions on
    those columns, so a write sorted by them needs no second shuffle. This option eagerly samples
    the input.
    """
    if not partition_by:
        return df.distinct()
    hashed = df.withColumn(_ROW_HASH, F.xxhash64(*map(quoted, df.columns)))
    return (
        _repartition_by_balanced_ranges(hashed, partition_by).distinct().drop(_ROW_HASH)
    )


def select_from_distinct(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Deduplicate on all columns of ``df`` and return only ``columns``."""
    return _compute_row_digests(df, columns).distinct().drop(*_DIGEST_COLUMNS)


def count_duplicates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``raw_rows``, ``duplicates_removed`` and deduplicated ``final_rows`` per group."""
    digest_counts = tally(_compute_row_digests(df, by), [*_DIGEST_COLUMNS, *by])
    raw_rows = row_count(digest_counts)
    final_rows = F.count("*")
    return digest_counts.groupBy(*by).agg(
        raw_rows.alias("raw_rows"),
        (raw_rows - final_rows).alias("duplicates_removed"),
        final_rows.alias("final_rows"),
    )

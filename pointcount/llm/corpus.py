"""Document input conventions, and the read and join helpers shared by all operators.

Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- rows with a null ``doc_id`` are dropped, since no result could reference them;
- rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text;
- other columns are never read, so their names cannot collide with output columns;
- empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.functions.columns import quoted
from pointcount.llm.expressions import sanitize_text
from pointcount.runtime import storage

_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1

# Spark's 64 MB default is too large: the JVM and each Python worker hold copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null ``doc_id``.

    The ids are checked first, so texts are shuffled only when there are duplicates.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if not valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).count():
        return valid_docs
    row = F.struct(*map(quoted, docs.columns))
    max_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    return valid_docs.groupBy("doc_id").agg(max_row).select("row.*")


def select_document_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a unique, non-null ``doc_id``, a non-null ``text`` and any ``extra_columns``.

    Also sets the session's Arrow batch size to suit text data, unless it is already configured.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    columns = [
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        *extra_columns,
    ]
    return deduplicate_by_id(docs.select(*columns))


def join_by_id(texts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join two corpus-sized tables on ``doc_id``.

    Id tables compress so well that the planner would broadcast them based on file size. A
    sort-merge join keeps the plan stable and memory bounded at any scale.
    """
    return texts.join(other.hint("merge"), "doc_id", how)


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    rows = join_by_id(deduplicate_by_id(docs), ids.select("doc_id"), "left_semi")
    return rows.select(*map(quoted, docs.columns))


def split_by_id_range(texts: DataFrame, num_splits: int) -> Sequence[DataFrame]:
    """Split documents into up to ``num_splits`` similarly sized id ranges that scans can prune."""
    quantiles = texts.approxQuantile(
        "doc_id", [i / num_splits for i in range(num_splits)], 0.01
    )[1:]
    split_points = sorted({int(q) for q in quantiles if _LOWEST_ID < q <= _HIGHEST_ID})
    bounds = pairwise([_LOWEST_ID, *split_points, _HIGHEST_ID + 1])
    return [
        texts.filter(F.col("doc_id").between(start, end - 1)) for start, end in bounds
    ]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document hashes to ``fold`` of ``num_folds`` stable, evenly sized folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return a 0/1 ``label`` per ``doc_id``. Other values are dropped; conflicts resolve to 1."""
    rows = labels.select(
        F.col("doc_id").cast("long"), F.col(column).try_cast("int").alias("label")
    )
    valid = rows.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Join ``df`` to at most ``max_rows`` labels, sampled by a hash of ``doc_id``.

    The limit bounds the size of the broadcast.
    """
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return df.join(F.broadcast(sampled_labels), "doc_id")

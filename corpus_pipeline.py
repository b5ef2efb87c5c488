"""Pipeline stages that turn raw documents into token ids for a training corpus.

Each stage takes the session, the output of the previous stage, and the data folder containing
``labels`` and ``benchmark``. All but the last return input rows unchanged, including extra
columns and nulls, with one row per ``doc_id`` as defined in ``pointcount.llm.corpus``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcount.llm import bpe, toxicity
from pointcount.llm.corpus import filter_documents_by_id, read_table
from pointcount.llm.decontamination import find_contamination
from pointcount.llm.exact_duplicates import find_exact_duplicates
from pointcount.llm.near_duplicates import find_near_duplicates
from pointcount.runtime.scratch import materialize, scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the folder's labelled documents."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.train(*training_tables))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return filter_documents_by_id(docs, find_near_duplicates(docs).filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents_by_id(docs, contamination.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded text."""
    decoded = bpe.round_trip(docs)
    return decoded.selectExpr(
        "doc_id", "CAST(size(ids) AS LONG) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch_space(spark, "corpus") as scratch:
        for name, stage in filter_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir), name)
            scratch.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)

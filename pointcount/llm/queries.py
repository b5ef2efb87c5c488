"""Queries that run each operator on a data directory's ``documents``, hashing large outputs."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.llm import bpe, katz, toxicity
from pointcount.llm.corpus import in_fold, read_table
from pointcount.llm.decontamination import find_contamination
from pointcount.llm.exact_duplicates import find_exact_duplicates
from pointcount.llm.licences import scan_licences
from pointcount.llm.near_duplicates import find_near_duplicates
from pointcount.llm.personal_data import KINDS, find_personal_data
from pointcount.llm.quality import score_quality
from pointcount.llm.repeated_passages import remove_repeated_passages


def expected_sql(name: str) -> str:
    """Load the DuckDB SQL that defines the expected result of query ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _count(items: Column | str) -> Column:
    return F.size(items).cast("long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in earlier documents and return per-document stats."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a hash of its seed spans, and all its spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_seeds(kind: str) -> Column:
        return _count(F.filter(seeds, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    seeds = F.filter("spans", lambda span: span.is_seed)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_seeds, KINDS),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on three quarters of ``labels``.

    Uses ``source`` as the host and ``lang`` as the path, as on sites with a directory per language.
    """
    held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(
        _read_documents(spark, data_dir), labels, host="source", path="lang"
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    matches = scan_licences(_read_documents(spark, data_dir))
    return matches.withColumn("licences", F.array_join("licences", ","))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-level 10-gram overlap with the ``benchmark`` items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = find_contamination(_read_documents(spark, data_dir), benchmark)
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on four fifths of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    return katz.score_documents(docs, docs.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and identify the one to keep in each cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on three quarters of ``labels``."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")

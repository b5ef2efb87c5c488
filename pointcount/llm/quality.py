"""Score document quality from text and source location using hierarchical empirical Bayes.

A logistic regression classifier turns text statistics into a log-likelihood ratio. This is combined
with a prior: the fraction of good documents under the same path, shrunk towards that of the host's
other paths, which is in turn shrunk towards the corpus mean. Shrinkage at each level is estimated
from the between-site variance, so sites with few documents carry little weight and homogeneous
corpora fall back on the classifier (Jewell's hierarchical credibility model, 1975).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions.columns import ColumnOrName, as_column
from pointcount.llm import arrays
from pointcount.llm.corpus import (
    binary_labels,
    select_document_texts,
    join_by_id,
    sample_labelled_rows,
)
from pointcount.operators import salted_join
from pointcount.runtime.scratch import materialize, scratch_space

MAX_TRAINING_ROWS = 100_000

# Prior strength in pseudo-counts: at least one document, effectively infinite if sites are alike.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e12
_RIDGE_PENALTY = 0.01
_SLICE_BYTES = 2**20


class HierarchicalPrior(NamedTuple):
    """Corpus-wide fraction of good documents and each level's prior strength in pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, without a leading ``www.``."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: ColumnOrName) -> Column:
    """Extract the top-level directory from a URL path."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios, repetition ratios and lengths."""
    data, offsets = arrays.get_byte_buffer(texts)
    is_space = arrays.is_space(data)
    words = arrays.find_words(~is_space, offsets)
    byte_counts = np.maximum(np.diff(offsets), 1)
    word_counts = np.diff(words.offsets)

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / byte_counts

    def duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(row_ids << np.uint64(40) | hashes >> np.uint64(24))
        duplicate_row_ids = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).view(
            np.int64
        )
        return np.bincount(duplicate_row_ids, minlength=len(texts)) / np.maximum(
            word_counts, 1
        )

    is_upper = arrays.is_between(data, "A", "Z")
    is_digit = arrays.is_between(data, "0", "9")
    is_letter = is_upper | arrays.is_between(data, "a", "z") | (data >= 0x80)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = ~(is_letter | is_digit | is_period_or_comma | is_space)
    char_masks = [is_upper, is_digit, is_period_or_comma, is_symbol, data == ord("\n")]

    hashes = arrays.hash_spans(data, words.starts, words.lengths)
    row_ids = arrays.offsets_to_group_ids(words.offsets).view(np.uint64)
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.offsets[:-1][word_counts > 0]] = 0
    return np.column_stack(
        [
            *(np.sqrt(byte_ratio(mask)) for mask in char_masks),
            duplicate_ratio(hashes),
            duplicate_ratio(arrays.combine(previous_hashes, hashes)),
            np.log1p(word_counts) / 10,
            np.log(byte_counts / np.maximum(word_counts, 1)) / 10,
        ]
    )


def _with_statistics(batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
        features = text_statistics(batch["text"])
        vectors = pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])
        yield batch.drop_columns("text").append_column(
            "x", vectors.cast(pa.list_(pa.float64()))
        )


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit the intercept and weights with an L2 penalty, using Newton's method with step halving."""
    x = np.column_stack([np.ones(len(y)), x])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(x.shape[1])
    while True:
        p = arrays.sigmoid(x @ weights)
        gradient = x.T @ (p - y) + _RIDGE_PENALTY * weights
        step = np.linalg.solve(
            x.T * (p * (1 - p)) @ x + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if step @ gradient < 1e-8:
            return weights
        weights -= step


def _with_text_score(
    features: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Fit the classifier and add ``text_score`` and ``evidence`` (log odds minus prior log odds)."""
    sample = sample_labelled_rows(
        features.select("doc_id", "x"), labels, max_rows
    ).toArrow()
    log_odds, prior_odds = F.lit(0.0), 1.0
    if len(sample):
        sample = sample.sort_by("doc_id")
        y = sample["label"].to_numpy()
        intercept, *weights = fit_logistic(
            np.array(sample["x"].to_pylist()), y
        ).tolist()
        terms = (F.col("x")[index] * weight for index, weight in enumerate(weights))
        log_odds = sum(terms, F.lit(intercept))
        prior_odds = float((y.sum() + 1) / (len(y) - y.sum() + 1))
    evidence = log_odds - F.log(F.lit(prior_odds))
    return features.withColumns(
        {"text_score": _sigmoid(log_odds), "evidence": evidence}
    ).drop("x")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def estimate_hierarchy(path_stats: DataFrame) -> HierarchicalPrior:
    """Estimate the prior from document, path and host variance components (method of moments).

    ``path_stats`` has one row per path, with its ``host`` and the count (``n``), sum (``total``)
    and sum of squares (``squares``) of its outcomes.
    """
    n = F.col("n").cast("double")
    total = F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.count("*").alias("paths"),
        F.sum(total * total / n).alias("by_path"),
        F.sum(n * n).alias("path_pairs"),
    )
    sums = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.count("*").alias("hosts"),
        F.sum(total * total / n).alias("by_host"),
        F.sum(n * n).alias("host_pairs"),
        F.sum(F.col("path_pairs") / n).alias("path_sizes"),
    ).first()
    if not sums.hosts:
        return HierarchicalPrior(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR)

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares / weight, 0.0) if weight > 1e-6 else 0.0

    def estimate_strength(between_var: float) -> float:
        pseudo_count = within_var / between_var if between_var else _STRONGEST_PRIOR
        return min(max(pseudo_count, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    mean = (sums.total + 0.5) / (sums.n + 1)
    within_dof = sums.n - sums.paths
    within_var = (
        estimate_variance(sums.squares - sums.by_path, within_dof)
        if within_dof
        else mean * (1 - mean)
    )
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        sums.n - sums.path_sizes,
    )
    explained = (sums.hosts - 1) * within_var + (
        sums.path_sizes - sums.path_pairs / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.total**2 / sums.n - explained,
        sums.n - sums.host_pairs / sums.n,
    )
    return HierarchicalPrior(
        mean, estimate_strength(host_var), estimate_strength(path_var)
    )


def _with_host_posterior(path_stats: DataFrame, prior: HierarchicalPrior) -> DataFrame:
    """Add the leave-one-path-out ``host_posterior`` and its ``strength`` as the path's prior."""
    n, (mean, host_strength, path_strength) = F.col("n"), prior
    # A path is a single draw from its host, so its weight saturates as its document count grows.
    weight = n * path_strength / (n + path_strength)
    weighted = path_stats.withColumns(
        {"weight": weight, "vote": weight * F.col("total") / n}
    )
    host_stats = weighted.groupBy("host").agg(
        F.sum("weight").alias("weights"), F.sum("vote").alias("votes")
    )
    weighted_sum = F.col("votes") - F.col("vote") + host_strength * mean
    total_weight = F.col("weights") - F.col("weight") + host_strength
    return salted_join(weighted, host_stats, ["host"], "path").select(
        *path_stats.columns,
        (weighted_sum / total_weight).alias("host_posterior"),
        (1 / (1 / path_strength + 1 / total_weight)).alias("strength"),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each document's probability of being good (``score``) and its ``predicted`` label.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, otherwise 0). The classifier is fitted on
    at most ``max_training_rows`` labelled rows. Site posteriors include every document, using its
    label if present and its ``text_score`` otherwise. ``path_posterior`` excludes the document
    itself, and ``host_posterior`` excludes its entire path. For URLs, pass ``url_host`` and
    ``url_section``.

    A null host or path is treated as an empty string. Empty, null and long texts are scored from
    their statistics like any other text, and duplicates are counted separately. Without labels
    every score is 0.5, and a score of exactly 0.5 is classified as good. See ``corpus`` for other
    edge cases.
    """
    site_keys = {"host": as_column(host), "path": as_column(path)}
    key_cols = [
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for name, col in site_keys.items()
    ]
    schema = "doc_id long, host string, path string, x array<double>"
    with scratch_space(docs.sparkSession, "quality") as workspace:
        features = select_document_texts(docs, *key_cols).mapInArrow(
            _with_statistics, schema
        )
        features = workspace.store(features, "statistics")
        doc_labels = workspace.store(binary_labels(labels, "quality"), "labels")
        text_scores = join_by_id(
            _with_text_score(features, doc_labels, max_training_rows),
            doc_labels,
            "left",
        )
        text_scores = workspace.store(
            text_scores.withColumn("outcome", F.coalesce("label", "text_score")), "rows"
        )
        outcome = F.col("outcome")
        path_stats = text_scores.groupBy(*site_keys).agg(
            F.count("*").alias("n"),
            F.sum(outcome).alias("total"),
            F.sum(outcome * outcome).alias("squares"),
        )
        path_stats = workspace.store(path_stats, "paths")
        path_stats = _with_host_posterior(path_stats, estimate_hierarchy(path_stats))

        prior = F.col("strength") * F.col("host_posterior")
        posterior = (F.col("total") - outcome + prior) / (
            F.col("n") - 1 + F.col("strength")
        )
        odds = F.greatest(posterior, F.lit(1e-12)) / F.greatest(
            1 - posterior, F.lit(1e-12)
        )
        score = F.round(_sigmoid(F.col("evidence") + F.log(odds)), 9)
        scored = salted_join(text_scores, path_stats, list(site_keys), "doc_id").select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "text_score",
            "host_posterior",
            posterior.alias("path_posterior"),
        )
        return materialize(scored, "quality")

"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot distinguish "stupid bug" from an insult aimed at a group, because each word is
common in harmless texts. A factorization machine also learns pairwise interactions between terms,
regardless of their position.

A term is a lowercased word or its stem, so inflected forms share a feature. Terms are hashed into a
fixed-size feature space, where each feature has a weight and latent factors. A feature's univariate
association with the label only determines how strongly these are regularized.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm import arrays, factorization
from pointcount.llm.corpus import (
    binary_labels,
    select_document_texts,
    join_by_id,
    sample_labelled_rows,
    deduplicate_by_id,
)
from pointcount.llm.expressions import sanitize_text
from pointcount.llm.factorization import FactorizationMachine, SparseRows
from pointcount.runtime.scratch import scratch_space
from pointcount.runtime.session import changed_settings

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000
RANK = 8
NUM_FEATURES = 2**20
STEM_BYTES = 5

# Critical G statistic: a term independent of the label reaches it with probability 1e-5.
_SIGNIFICANCE_THRESHOLD = 19.5

# Prior precisions (regularization strengths) of weights and factors, for significant and for
# uninformative terms. With weak regularization, the many uninformative terms would overfit.
_TELLING_PRECISION = 0.2
_NEUTRAL_PRECISION = 1000.0
_TELLING_FACTOR_PRECISION = 30.0
_NEUTRAL_FACTOR_PRECISION = 150.0

# Minimum word count for length normalization, which caps the weight of a word in a short text.
_MIN_WORDS = 25
_SLICE_BYTES = 2 * 2**20

# Keep feature partitions small, since several copies are held in memory on the way to the driver.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2m",
    "spark.sql.files.openCostInBytes": "64k",
}
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2 * 2**20)}

# Feature statistics allocate many temporary arrays, so they are computed in chunks.
_FEATURE_CHUNKS = 32


class ToxicityModel(NamedTuple):
    """Toxicity classifier backed by a factorization machine over hashed term features."""

    machine: FactorizationMachine


class _TrainingExample(NamedTuple):
    """A labelled text spilled at offset ``start``: ``size`` bytes each of indices, then values."""

    doc_id: int
    label: int
    start: int
    size: int

    def cells(self, file: BinaryIO) -> tuple[np.ndarray, np.ndarray]:
        file.seek(self.start)
        return np.frombuffer(file.read(self.size), "i4"), np.frombuffer(
            file.read(self.size), "f4"
        )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and stem hashes, the row index of each, and the word count per text."""
    data, words = arrays.tokenize_words(texts)
    row_ids = arrays.offsets_to_group_ids(words.offsets)
    is_long = words.lengths > STEM_BYTES
    stems = arrays.uint64_windows(data)[words.starts[is_long]] << np.uint64(
        64 - 8 * STEM_BYTES
    )
    hashes = [arrays.hash_spans(data, words.starts, words.lengths), arrays.mix64(stems)]
    return (
        np.concatenate(hashes),
        np.concatenate([row_ids, row_ids[is_long]]),
        np.diff(words.offsets),
    )


def _extract_features(texts: pa.Array, num_features: int) -> SparseRows:
    """Build hashed features, normalized for length as the square root of counts per 100 words."""
    hashes, row_ids, word_counts = _hash_terms(texts)
    flat_indices, counts = np.unique(
        row_ids * num_features + arrays.assign_shards(hashes, num_features),
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, num_features)
    values = np.sqrt(100 * counts / np.maximum(word_counts[rows], _MIN_WORDS))
    return SparseRows(
        np.searchsorted(rows, np.arange(len(texts) + 1)), columns, values, num_features
    )


def _deduplicate_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``doc_id`` per distinct labelled text with its majority ``label`` (1 on ties)."""
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    by_digest = join_by_id(binary_labels(labels, "toxic"), digests).groupBy("digest")
    label = (F.avg("label") >= 0.5).cast("int")
    return by_digest.agg(F.min("doc_id").alias("doc_id"), label.alias("label")).drop(
        "digest"
    )


def _build_training_rows(batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
        x = _extract_features(batch["text"], NUM_FEATURES)
        parts = x.columns.astype(np.int32), x.values.astype(np.float32)
        packed = [arrays.to_binary_column(part, x.offsets) for part in parts]
        names = ["doc_id", "label", "slots", "values"]
        yield pa.record_batch([batch["doc_id"], batch["label"], *packed], names)


def _spill_examples(sample: DataFrame, file: BinaryIO) -> list[_TrainingExample]:
    """Return examples sorted by ``doc_id``, spilling features to ``file`` to be read per batch."""
    rows = sample.mapInArrow(
        _build_training_rows, "doc_id long, label int, slots binary, values binary"
    )
    examples = []
    with scratch_space(sample.sparkSession, "toxicity") as space:
        features = space.store(rows, "features", **_SMALL_ROW_GROUP_OPTIONS)
        with changed_settings(space.spark, _SMALL_PARTITION_SETTINGS):
            for doc_id, label, indices, values in features.toLocalIterator():
                examples.append(
                    _TrainingExample(doc_id, label, file.tell(), len(indices))
                )
                file.write(indices + values)
    return sorted(examples)


def _read_feature_rows(
    examples: list[_TrainingExample], file: BinaryIO, places: np.ndarray
) -> SparseRows:
    indices, values = zip(*(examples[i].cells(file) for i in places), strict=True)
    offsets = arrays.sizes_to_offsets([len(row) for row in indices])
    return SparseRows(
        offsets,
        np.concatenate(indices, dtype=np.intp),
        np.concatenate(values),
        NUM_FEATURES,
    )


def _compute_g_statistics(
    doc_freqs: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Compute each feature's G statistic from its document frequency in clean and toxic texts."""

    def x_log_x(count: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1))

    def entropy(counts: np.ndarray) -> np.ndarray:
        return x_log_x(counts.sum(axis=0)) - x_log_x(counts).sum(axis=0)

    return 2 * (
        entropy(class_counts)
        - entropy(doc_freqs)
        - entropy(class_counts[:, None] - doc_freqs)
    )


def _compute_prior_precisions(
    g_statistics: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return weight and factor prior precisions, which decrease as a feature nears significance."""
    significance = np.minimum(g_statistics / _SIGNIFICANCE_THRESHOLD, 1)
    return (
        _TELLING_PRECISION**significance * _NEUTRAL_PRECISION ** (1 - significance),
        _TELLING_FACTOR_PRECISION**significance
        * _NEUTRAL_FACTOR_PRECISION ** (1 - significance),
    )


def _fit(
    examples: list[_TrainingExample], file: BinaryIO, rank: int
) -> FactorizationMachine:
    y = np.array([example.label for example in examples])
    doc_freqs = np.zeros((2, NUM_FEATURES), np.int32)
    for example in examples:
        indices, _ = example.cells(file)
        doc_freqs[example.label][indices] += 1
    class_counts = np.bincount(y, minlength=2)
    chunks = np.array_split(doc_freqs, _FEATURE_CHUNKS, axis=1)
    precisions = tuple(
        np.hstack(
            [
                _compute_prior_precisions(_compute_g_statistics(chunk, class_counts))
                for chunk in chunks
            ]
        )
    )
    occurrences = doc_freqs.sum(axis=0, dtype=np.int32)
    return factorization.fit(
        partial(_read_feature_rows, examples, file), y, occurrences, precisions, rank
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    rank: int = RANK,
) -> ToxicityModel:
    """Train a model on ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Texts are deduplicated and given their majority label. The model is fitted on at most
    ``max_rows`` of them, sampled by ID hash. ``rank`` is the number of latent factors per term;
    0 gives a linear model. Labels with no matching document are ignored. With no labels at all,
    the model classifies nothing as toxic.
    """
    texts = select_document_texts(docs)
    sample = sample_labelled_rows(texts, _deduplicate_labels(texts, labels), max_rows)
    with tempfile.TemporaryFile() as file:
        examples = _spill_examples(sample, file)
        if not examples:
            return ToxicityModel(
                FactorizationMachine(
                    np.array([-np.inf]), np.zeros(1), np.zeros((1, rank))
                )
            )
        return ToxicityModel(_fit(examples, file, rank))


def _score_texts(texts: pa.Array, model: ToxicityModel) -> Iterator[np.ndarray]:
    for batch in arrays.split_text_batches(
        [pa.record_batch({"text": texts})], _SLICE_BYTES
    ):
        yield model.machine.probabilities(
            _extract_features(batch["text"], len(model.machine.weights))
        )


def _score_column(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        # Round because floating-point error in a matrix product depends on the row's position.
        return pa.array(np.concatenate([[], *_score_texts(texts, model)]).round(12))

    return toxicity(text)


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

    A score depends only on the full text, so duplicates score the same. Empty and null texts are
    scored like a text with no known terms. Other irregular rows are handled as in ``corpus``.
    """
    scores = select_document_texts(docs).select(
        "doc_id", _score_column(F.col("text"), model).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``, with all columns. No text is shuffled."""
    return deduplicate_by_id(docs).filter(
        _score_column(sanitize_text(), model) < threshold
    )

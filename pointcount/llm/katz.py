"""Score texts with a Katz backoff language model (Katz, 1987).

An observed n-gram has probability ``(count - discount) / context count``, using Good-Turing
discounts. An unseen n-gram has its context's backoff weight times the probability of its suffix.
The weight redistributes exactly the discounted mass, so for every context the probabilities of
all known tokens and the single unknown token sum to 1. No n-gram is pruned.

Each order is a table of packed shards, bucketed by the hash of the full n-gram, so even a word
making up a third of all tokens causes no skew. The tables are never broadcast or shuffled: each
block sends lookup requests for its distinct keys to their shards and receives the values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.llm import ngrams
from pointcount.llm.buckets import (
    WIDE_ROW_WRITE_OPTIONS,
    BucketedTables,
    load_state,
    save_state,
)
from pointcount.llm.corpus import select_document_texts, split_by_id_range
from pointcount.runtime.scratch import Workspace, materialize, scratch_space
from pointcount.runtime.sizing import MIB, estimate_task_count

ORDER = 2
SCORING_PASSES = 3

# Counts above this are considered reliable. They are discounted by just ``RESERVED_MASS``, so a
# context with only frequent continuations does not assign zero probability to all other tokens.
MAX_DISCOUNTED_COUNT = 5
RESERVED_MASS = 0.01

# Discount used when there are too few n-grams for a valid Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5

_INPUT_BYTES_PER_BUCKET = 16 * MIB
_SHARDS_PER_BUCKET = 8
_COUNTS_SCHEMA = "shard long, contexts binary, suffixes binary, counts binary"
_COUNT_STATS_SCHEMA = f"{_COUNTS_SCHEMA}, spectrum array<long>, tokens long"
_ESTIMATES_SCHEMA = "shard long, keys binary, counts binary, probabilities binary"
_MODEL_TABLE_SCHEMA = f"{_ESTIMATES_SCHEMA}, backoffs binary"
_REQUESTS_SCHEMA = "shard long, keys binary, block long, order long"
_SUMS_SCHEMA = "shard long, keys binary, counts binary, freed binary, lower binary"
_BLOCKS_SCHEMA = (
    "block long, doc_ids binary, words binary, codes binary, offsets binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def good_turing_discounts(spectrum: Sequence[int]) -> list[float]:
    """Return the discount for each count starting at 1; the last applies to all higher counts.

    ``spectrum`` holds the counts of counts: the number of n-grams seen once, twice, and so on.
    """
    max_count, discounts = MAX_DISCOUNTED_COUNT, []
    cutoff_ratio = (
        (max_count + 1) * spectrum[max_count] / spectrum[0] if spectrum[0] else 1
    )
    for count in range(1, max_count + 1):
        discount = 0.0
        if cutoff_ratio < 1 and spectrum[count - 1]:
            adjusted_count = (count + 1) * spectrum[count] / spectrum[count - 1]
            discount = (count - adjusted_count) / (1 - cutoff_ratio)
        discounts.append(discount if 0 < discount < count else FALLBACK_DISCOUNT)
    return [*discounts, RESERVED_MASS]


@dataclass
class ModelMetadata:
    """Model settings and statistics. ``tables`` names the n-gram tables, lowest order first."""

    buckets: int
    texts: int
    tokens: int = 0
    vocabulary: int = 0
    unknown: float = 1.0
    tables: list[str] = field(default_factory=list)


class KatzModel:
    """A Katz backoff model whose tables are stored in a workspace.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. Every text, even an empty
    or null one, gets an end-of-text token. Texts are not truncated, and duplicates count each time.
    A model trained on empty input has only the unknown token and gives every text a score of 0.
    See ``corpus`` for other edge cases.
    """

    def __init__(self, space: Workspace, metadata: ModelMetadata):
        self.facts = metadata
        self._store = BucketedTables(space, "shard", metadata.buckets)
        self._shards = metadata.buckets * _SHARDS_PER_BUCKET

    @classmethod
    def train(cls, space: Workspace, docs: DataFrame, order: int = ORDER) -> KatzModel:
        """Count all n-grams of up to ``order`` tokens, and store the model in ``space``."""
        if order < 1:
            raise ValueError(f"The order must be at least 1, got {order}")
        texts = select_document_texts(docs)
        model = cls(
            space,
            ModelMetadata(
                estimate_task_count(docs, _INPUT_BYTES_PER_BUCKET), texts.count()
            ),
        )
        for n in range(1, order + 1):
            model._add_order(texts.select("text"), n)
        save_state(space, asdict(model.facts))
        return model

    @classmethod
    def load(cls, space: Workspace) -> KatzModel:
        """Load the most recently trained model from ``space``."""
        state = load_state(space)
        if state is None:
            raise FileNotFoundError(f"No language model was trained in {space.root}")
        return cls(space, ModelMetadata(**state))

    def score(self, docs: DataFrame, passes: int = SCORING_PASSES) -> DataFrame:
        """Return each document's log10 probability as ``score``, and its per-token ``perplexity``.

        ``n_known`` is how many of its ``n_tokens`` are in the vocabulary, and ``train_tokens`` is
        the training token count. ``base_score`` is the unigram score with add-0.5 smoothing. More
        ``passes`` over document id ranges use less scratch space and give the same result.
        """
        order = len(self.facts.tables)
        metadata = self.facts
        scores = []
        stats = {
            "tokens": metadata.tokens,
            "vocabulary": metadata.vocabulary,
            "unknown": metadata.unknown,
        }
        score_blocks = partial(ngrams.score_blocks, order=order, **stats)
        num_salts = math.ceil(
            estimate_task_count(docs, _INPUT_BYTES_PER_BUCKET)
            / metadata.buckets
            / passes
        )
        for texts in split_by_id_range(select_document_texts(docs), passes):
            with scratch_space(docs.sparkSession, "scoring") as space:
                blocks = texts.mapInArrow(ngrams.form_blocks, _BLOCKS_SCHEMA)
                blocks = space.store(blocks, "blocks", **WIDE_ROW_WRITE_OPTIONS)
                responses = [
                    self._answers_for(blocks, n, num_salts) for n in range(1, order + 1)
                ]
                all_responses = reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), responses
                )
                joined = _join_responses(
                    blocks, all_responses.repartition("block"), "block"
                )
                scores.append(
                    materialize(
                        joined.mapInArrow(score_blocks, _SCORES_SCHEMA), "scores"
                    )
                )
        return reduce(DataFrame.union, scores).withColumns(
            {
                "train_tokens": F.lit(metadata.tokens).cast("long"),
                "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
            }
        )

    def _add_order(self, texts: DataFrame, order: int) -> None:
        """Write the table for ``order`` and add backoff weights to the next lower order."""
        counts_table = self._store.write(self._count(texts, order), "counts")
        counts = self._store.read(counts_table, _COUNT_STATS_SCHEMA)
        metadata = self.facts
        spectrum_sums = [
            F.sum(F.col("spectrum")[i]) for i in range(MAX_DISCOUNTED_COUNT + 2)
        ]
        summary = counts.agg(F.sum("tokens"), *spectrum_sums).first()
        metadata.tokens, *spectrum = (total or 0 for total in summary)
        discounts = good_turing_discounts(spectrum)
        if order == 1 and metadata.tokens:
            discounted_mass = sum(
                d * n
                for d, n in zip([*discounts, RESERVED_MASS], spectrum, strict=True)
            )
            metadata.vocabulary, metadata.unknown = (
                sum(spectrum),
                discounted_mass / metadata.tokens,
            )

        rows = (
            counts
            if order == 1
            else self._with_lower(counts, "contexts", order, "counts")
        )
        totals = {"tokens": metadata.tokens, "texts": metadata.texts}
        estimate = partial(ngrams.estimate, order=order, discounts=discounts, **totals)
        metadata.tables.append(
            self._store.write(rows.mapInArrow(estimate, _ESTIMATES_SCHEMA), "ngrams")
        )
        if order > 1:
            self._weigh_contexts(counts, order, discounts)
        self._store.release(counts_table)

    def _count(self, texts: DataFrame, order: int) -> DataFrame:
        count_ngrams = partial(ngrams.count_in_blocks, order=order, shards=self._shards)
        shards = self._store.align(
            texts.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        ).groupBy("shard")
        limit = MAX_DISCOUNTED_COUNT + 1
        return shards.applyInArrow(
            lambda partial_counts: ngrams.merge_counts(partial_counts, limit),
            _COUNT_STATS_SCHEMA,
        )

    def _weigh_contexts(
        self, counts: DataFrame, order: int, discounts: list[float]
    ) -> None:
        sum_by_context = partial(
            ngrams.sum_by_context, order=order, discounts=discounts, shards=self._shards
        )
        partial_sums = self._with_lower(
            counts, "suffixes", order, "probabilities"
        ).mapInArrow(sum_by_context, _SUMS_SCHEMA)
        sums_agg = F.collect_list(F.struct("keys", "counts", "freed", "lower")).alias(
            "sums"
        )
        sums = self._store.align(partial_sums).groupBy("shard").agg(sums_agg)
        rows = (
            self._table(order - 1)
            .drop("backoffs")
            .join(sums.hint("merge"), "shard", "full")
        )
        weighted_table = self._store.write(
            rows.mapInArrow(ngrams.add_backoffs, _MODEL_TABLE_SCHEMA), "ngrams"
        )
        self._store.release(self.facts.tables[order - 2])
        self.facts.tables[order - 2] = weighted_table

    def _with_lower(
        self, counts: DataFrame, key_column: str, order: int, column: str
    ) -> DataFrame:
        """Join each counts shard to the next lower order's ``column``, by context or suffix."""
        build_requests = partial(
            ngrams.request_parts,
            column=key_column,
            order=order - 1,
            shards=self._shards,
        )
        requests = counts.select("shard", key_column).mapInArrow(
            build_requests, _REQUESTS_SCHEMA
        )
        responses = self._look_up(requests, order - 1, [column])
        by_block = responses.repartition(self._store.count, "block")
        return _join_responses(
            counts.withColumn("block", F.col("shard")), by_block, "block"
        )

    def _answers_for(self, blocks: DataFrame, order: int, num_salts: int) -> DataFrame:
        build_requests = partial(
            ngrams.request_ngrams, order=order, shards=self._shards
        )
        columns = ngrams.scoring_columns(order, len(self.facts.tables))
        return self._look_up(
            blocks.mapInArrow(build_requests, _REQUESTS_SCHEMA),
            order,
            columns,
            num_salts,
        )

    def _look_up(
        self, requests: DataFrame, order: int, columns: list[str], num_salts=1
    ) -> DataFrame:
        """Look up ``columns`` for the requested keys.

        ``num_salts`` splits each shard's requests into groups, for inputs larger than the model.
        """
        requests_agg = F.collect_list(
            F.struct("block", "order", "shard", "keys")
        ).alias("requests")
        salt = F.pmod(F.xxhash64("block"), F.lit(num_salts)).alias("lane")
        grouped_requests = (
            self._store.align(requests).groupBy("shard", salt).agg(requests_agg)
        )
        table = self._table(order).select("shard", "keys", *columns)
        schema = "block long, order long, shard long" + "".join(
            f", {c} binary" for c in columns
        )
        rows = grouped_requests.join(table.hint("merge"), "shard", "left")
        return rows.mapInArrow(partial(ngrams.answer, columns=columns), schema)

    def _table(self, order: int) -> DataFrame:
        return self._store.read(self.facts.tables[order - 1], _MODEL_TABLE_SCHEMA)


def _join_responses(
    blocks: DataFrame, responses: DataFrame, join_key: str
) -> DataFrame:
    """Join each block to its lookup responses, sorted by order and shard, as ``answers``."""
    responses_agg = F.sort_array(
        F.collect_list(F.struct(*responses.drop(join_key).columns))
    ).alias("answers")
    return blocks.join(
        responses.groupBy(join_key).agg(responses_agg).hint("merge"), join_key
    )


def score_documents(
    docs: DataFrame, training_docs: DataFrame, order: int = ORDER
) -> DataFrame:
    """Train a temporary model on ``training_docs`` and score ``docs`` with ``KatzModel.score``."""
    with scratch_space(docs.sparkSession, "language-model") as space:
        return KatzModel.train(space, training_docs, order).score(docs)

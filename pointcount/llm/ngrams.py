"""Executor-side steps of the n-gram model, each processing a block or shard of bounded size.

An n-gram is identified by a 64-bit *key* that combines the keys of its *context* (all tokens but
the last) and its *suffix* (all but the first). Each shard stores a key range as sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointcount.llm import arrays

# Sentinels: START is the context of a text's first token, and END is the end-of-text token.
START, END = np.uint64(1), np.uint64(2)

# Value columns of an n-gram table and their defaults for missing keys.
UNSEEN_DEFAULTS = {
    "counts": np.int64(0),
    "probabilities": np.float64(0),
    "backoffs": np.float64(1),
}

_COUNTING_SLICE_BYTES = 8 * 2**20
_SCORING_SLICE_BYTES = 4 * 2**20
_CACHE_BLOCK_BYTES = 2**18


class NGrams(NamedTuple):
    """Parallel key arrays for the n-grams of a single order ending at each token."""

    contexts: np.ndarray
    suffixes: np.ndarray
    keys: np.ndarray


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise a batch of texts and return the token hashes and per-text offsets."""
    tokens, sizes = [], []
    for chunk in arrays.split_text_batches([batch], _CACHE_BLOCK_BYTES):
        data, offsets = arrays.get_byte_buffer(pc.ascii_lower(chunk["text"]))
        words = arrays.find_words(~arrays.is_space(data), offsets)
        hashes = arrays.hash_spans(data, words.starts, words.lengths)
        tokens.append(np.insert(hashes, words.offsets[1:], END))
        sizes.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), arrays.sizes_to_offsets(np.concatenate(sizes))


def _extend_ngrams(keys: np.ndarray, offsets: np.ndarray) -> NGrams:
    """Build the next-order n-grams from the ``keys`` of the n-grams ending at each token."""
    contexts = np.roll(keys, 1)
    contexts[offsets[:-1]] = START
    return NGrams(contexts, keys, arrays.combine(contexts, keys))


def _build_unigrams(tokens: np.ndarray) -> NGrams:
    """Build unigrams from token hashes, using 0 as the context key."""
    return NGrams(np.zeros(len(tokens), np.uint64), tokens, arrays.mix64(tokens))


def _count_distinct_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[NGrams, np.ndarray]:
    """Return the distinct n-grams of the given ``order`` and their counts."""
    if order == 1:
        words, counts = np.unique(tokens, return_counts=True)
        return _build_unigrams(words), counts
    ngrams = _build_unigrams(tokens)
    for _ in range(1, order):
        ngrams = _extend_ngrams(ngrams.keys, offsets)
    sort_idx, run_offsets = arrays.sort_hashes(ngrams.keys)
    unique_idx = sort_idx[run_offsets[:-1]]
    return NGrams(*(field[unique_idx] for field in ngrams)), np.diff(run_offsets)


def _block_keys(
    block: pa.RecordBatch, order: int
) -> list[tuple[np.ndarray, np.ndarray | slice]]:
    """Return the lookup keys and a token-to-key indexer for each order of a ``form_blocks`` row.

    Unigram keys cover the block's distinct words. The last key is always ``START``.
    """
    keys = _build_unigrams(arrays.unpack(block["words"], np.uint64)).keys
    keys_by_order = [(np.append(keys, START), arrays.unpack(block["codes"], np.int32))]
    for _ in range(1, order):
        keys, token_indexer = keys_by_order[-1]
        keys = _extend_ngrams(
            keys[token_indexer], arrays.unpack(block["offsets"], np.int64)
        ).keys
        keys_by_order.append((np.append(keys, START), slice(-1)))
    return keys_by_order


def _lookup_values(
    keys: np.ndarray, query_keys: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray]:
    """Look up ``query_keys`` in columns aligned with the sorted ``keys``, with defaults for misses."""
    indices = np.searchsorted(keys, query_keys)
    indices[np.append(keys, START)[indices] != query_keys] = len(keys)
    return {
        name: np.append(values, UNSEEN_DEFAULTS[name])[indices]
        for name, values in columns.items()
    }


def _build_requests(
    block_id: int, order: int, keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Build deduplicated lookup requests. Responses sorted by shard align with the sorted keys."""
    keys = np.sort(keys)
    keys = keys[arrays.run_offsets(keys)[:-1]]
    requests = arrays.pack("shard", arrays.assign_shards(keys, shards), keys=keys)
    for name, value in (("block", block_id), ("order", order)):
        requests = requests.append_column(
            name, pa.array(np.full(len(requests), value, np.int64))
        )
    return requests


def _unpack_responses(
    row: pa.RecordBatch, order: int, keys: np.ndarray, *columns: str
) -> list[np.ndarray]:
    """Unpack responses to ``_build_requests`` into one array per column, aligned with ``keys``."""
    responses = row["answers"].flatten()
    start, stop = np.searchsorted(
        responses.field("order").to_numpy(), [order, order + 1]
    )
    sort_idx, run_offsets = arrays.sort_hashes(keys)
    ranks = np.empty_like(sort_idx)
    ranks[sort_idx] = arrays.offsets_to_group_ids(run_offsets)
    return [
        arrays.unpack(responses.field(name)[start:stop], UNSEEN_DEFAULTS[name].dtype)[
            ranks
        ]
        for name in columns
    ]


def _discount_amounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Return the discount for each count; the last of ``discounts`` applies to all higher counts."""
    return np.asarray(discounts)[np.minimum(counts, len(discounts)) - 1]


def count_in_blocks(batches, order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts by text block, so even a hot key emits one record per block."""
    for batch in arrays.split_text_batches(batches, _COUNTING_SLICE_BYTES):
        (contexts, suffixes, keys), counts = _count_distinct_ngrams(
            *_hash_tokens(batch), order
        )
        shard_ids = arrays.assign_shards(keys, shards)
        yield arrays.pack(
            "shard", shard_ids, contexts=contexts, suffixes=suffixes, counts=counts
        )


def merge_counts(partials: pa.Table, max_count: int) -> pa.Table:
    """Merge a shard's partial n-gram counts and compute the counts of counts up to ``max_count``."""
    contexts = arrays.unpack(partials["contexts"], np.uint64)
    suffixes = arrays.unpack(partials["suffixes"], np.uint64)
    keys = arrays.combine(contexts, suffixes)
    unique_idx, counts = arrays.sum_by_key(
        keys, arrays.unpack(partials["counts"], np.int64)
    )
    columns = {
        "contexts": contexts[unique_idx],
        "suffixes": suffixes[unique_idx],
        "counts": counts,
    }
    row = arrays.pack_row("shard", partials["shard"][0], **columns)
    spectrum = np.bincount(np.minimum(counts, max_count + 1), minlength=max_count + 2)[
        1:
    ]
    row = row.append_column("spectrum", pa.array([spectrum]))
    return pa.table(row.append_column("tokens", pa.array([counts.sum()])))


def request_parts(
    batches, column: str, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Build requests to look up each count shard's contexts or suffixes in the ``order`` table."""
    for row in arrays.iter_row_batches(batches):
        keys = arrays.unpack(row[column], np.uint64)
        yield _build_requests(row["shard"][0].as_py(), order, keys, shards)


def answer(batches, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield responses to the lookup ``requests`` routed to each table shard."""
    for row in arrays.iter_row_batches(batches):
        requests = row["requests"].flatten()
        key_bytes, offsets = arrays.get_byte_buffer(requests.field("keys"))
        stored = {
            name: arrays.unpack(row[name], UNSEEN_DEFAULTS[name].dtype)
            for name in columns
        }
        values = _lookup_values(
            arrays.unpack(row["keys"], np.uint64), key_bytes.view(np.uint64), **stored
        )
        routing_cols = {
            name: requests.field(name) for name in ("block", "order", "shard")
        }
        packed = {
            name: arrays.to_binary_column(values[name], offsets // 8)
            for name in columns
        }
        yield pa.record_batch({**routing_cols, **packed})


def estimate(batches, order: int, discounts: Sequence[float], tokens: int, texts: int):
    """Estimate each n-gram's probability as its discounted count divided by its context count."""
    for row in arrays.iter_row_batches(batches):
        contexts = arrays.unpack(row["contexts"], np.uint64)
        counts = arrays.unpack(row["counts"], np.int64)
        totals = tokens
        if order > 1:
            (totals,) = _unpack_responses(row, order - 1, contexts, "counts")
            totals[contexts == START] = texts
        yield arrays.pack_row(
            "shard",
            row["shard"][0],
            keys=arrays.combine(contexts, arrays.unpack(row["suffixes"], np.uint64)),
            counts=counts,
            probabilities=(counts - _discount_amounts(counts, discounts)) / totals,
        )


def sum_by_context(batches, order: int, discounts: Sequence[float], shards: int):
    """Sum n-gram counts, discounts and lower-order probabilities by context within each shard."""
    for row in arrays.iter_row_batches(batches):
        contexts = arrays.unpack(row["contexts"], np.uint64)
        suffixes = arrays.unpack(row["suffixes"], np.uint64)
        counts = arrays.unpack(row["counts"], np.int64)
        (lower_order_probs,) = _unpack_responses(
            row, order - 1, suffixes, "probabilities"
        )
        unique_idx, *sums = arrays.sum_by_key(
            contexts, counts, _discount_amounts(counts, discounts), lower_order_probs
        )
        keys = contexts[unique_idx]
        columns = dict(zip(("counts", "freed", "lower"), sums, strict=True))
        yield arrays.pack(
            "shard", arrays.assign_shards(keys, shards), keys=keys, **columns
        )


def add_backoffs(batches) -> Iterator[pa.RecordBatch]:
    """Add backoff weights that redistribute each context's discounted mass to unseen n-grams."""
    for row in arrays.iter_row_batches(batches):
        sums = row["sums"].flatten()
        contexts = arrays.unpack(sums.field("keys"), np.uint64)
        unique_idx, counts, total_discounts, lower_order_mass = arrays.sum_by_key(
            contexts,
            arrays.unpack(sums.field("counts"), np.int64),
            arrays.unpack(sums.field("freed"), np.float64),
            arrays.unpack(sums.field("lower"), np.float64),
        )
        contexts = contexts[unique_idx]
        ngrams = arrays.unpack(row["keys"], np.uint64)
        stored = {
            "counts": arrays.unpack(row["counts"], np.int64),
            "probabilities": arrays.unpack(row["probabilities"], np.float64),
        }
        # START is the only context that is not already an n-gram in the table.
        keys = np.sort(np.concatenate([contexts[contexts == START], ngrams]))
        yield arrays.pack_row(
            "shard",
            row["shard"][0],
            keys=keys,
            **_lookup_values(ngrams, keys, **stored),
            **_lookup_values(
                contexts,
                keys,
                backoffs=total_discounts / counts / (1 - lower_order_mass),
            ),
        )


def form_blocks(batches) -> Iterator[pa.RecordBatch]:
    """Tokenise texts and pack each scoring block into one row, keyed by its first ``doc_id``."""
    for batch in arrays.split_text_batches(batches, _SCORING_SLICE_BYTES):
        tokens, offsets = _hash_tokens(batch)
        encoded = pa.array(tokens).dictionary_encode()
        yield arrays.pack_row(
            "block",
            batch["doc_id"][0],
            doc_ids=batch["doc_id"].to_numpy(),
            words=encoded.dictionary.to_numpy(),
            codes=encoded.indices.to_numpy(),
            offsets=offsets,
        )


def request_ngrams(batches, order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Build lookup requests for each text block's n-grams of the given ``order``."""
    for row in arrays.iter_row_batches(batches):
        keys, _ = _block_keys(row, order)[-1]
        yield _build_requests(row["block"][0].as_py(), order, keys, shards)


def score_blocks(batches, order: int, tokens: int, vocabulary: int, unknown: float):
    """Evaluate the backoff recursion for every token and sum the log probabilities by text."""
    for row in arrays.iter_row_batches(batches):
        offsets = arrays.unpack(row["offsets"], np.int64)
        text_starts = offsets[:-1]
        probability = unknown
        backoff = 1.0
        for length, (keys, token_indexer) in enumerate(
            _block_keys(row, order), start=1
        ):
            columns = scoring_columns(length, order)
            values = dict(
                zip(
                    columns, _unpack_responses(row, length, keys, *columns), strict=True
                )
            )
            ngram_probs = values["probabilities"][token_indexer]
            probability = np.where(ngram_probs > 0, ngram_probs, backoff * probability)
            if "counts" in values:
                counts = values["counts"][token_indexer]
            if "backoffs" in values:
                backoff = np.roll(values["backoffs"][token_indexer], 1)
                backoff[text_starts] = values["backoffs"][-1]
        smoothed = (counts + 0.5) / (tokens + 0.5 * (vocabulary + 1))
        yield pa.record_batch(
            {
                "doc_id": arrays.unpack(row["doc_ids"], np.int64),
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(counts > 0, text_starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(smoothed), text_starts),
                "score": np.add.reduceat(np.log10(probability), text_starts),
            }
        )


def scoring_columns(length: int, order: int) -> list[str]:
    """Return the columns that a model of the given ``order`` needs from its ``length``-gram table."""
    is_required = {
        "counts": length == 1,
        "probabilities": True,
        "backoffs": length < order,
    }
    return [name for name in UNSEEN_DEFAULTS if is_required[name]]

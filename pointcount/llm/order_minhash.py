"""Order MinHash sketches of texts (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its occurrence index, the number of times it appeared earlier in the
text. A sketch consists of the labelled shingles with the lowest hashes, in text order. Two texts
share a sketch only if they contain the same shingles with similar frequency and in the same order.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa

from pointcount.llm import arrays

_POSITION_BITS = np.uint64(0xFFFFFFFF)


def shingles(texts: pa.Array, words_per_shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word shingles and the per-text offsets into them.

    A text with at least one word but fewer than ``words_per_shingle`` produces a single shingle.
    """
    data, words = arrays.tokenize_words(texts)
    word_counts = np.diff(words.offsets)
    padding = words_per_shingle - 1
    # Zero-pad each text so that a short shingle is completed without reading into the next text.
    offsets = arrays.sizes_to_offsets(word_counts + padding)
    padded = np.zeros(offsets[-1] + padding, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], word_counts)] = arrays.hash_spans(
        data, *words[:2]
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(words_per_shingle):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + padded[shift : shift + len(hashes)]
    sizes = np.maximum(word_counts - padding, word_counts > 0)
    return arrays.mix64(
        hashes[arrays.concat_ranges(offsets[:-1], sizes)]
    ), arrays.sizes_to_offsets(sizes)


def _hash_with_occurrence(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with its occurrence index within the text."""
    per_text_hashes = (
        hashes
        + arrays.offsets_to_group_ids(offsets).view(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    sort_idx, run_offsets = arrays.sort_hashes(per_text_hashes)
    occurrences = np.empty(len(hashes), np.uint64)
    occurrences[sort_idx] = np.arange(len(hashes)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    return arrays.combine(occurrences, hashes)


def sketches(
    hashes: np.ndarray, offsets: np.ndarray, count: int, length: int
) -> np.ndarray:
    """Compute ``count`` hashed sketches of ``length`` shingles, one row per text with shingles."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    labelled = np.append(_hash_with_occurrence(hashes, offsets), np.uint64(0))
    positions = np.arange(len(labelled), dtype=np.uint64)
    # Masks already selected shingles. Its position bits point to the zero that pads short sketches.
    sentinel = ~_POSITION_BITS | positions[-1]
    signatures = np.empty((len(text_starts), count), np.uint64)
    for i, seed in enumerate(arrays.mix64(np.arange(1, count + 1, dtype=np.uint64))):
        sort_keys = labelled * (seed | np.uint64(1))
        sort_keys &= ~_POSITION_BITS
        sort_keys |= positions
        sort_keys[-1] = sentinel
        selected_positions = np.empty((length, len(text_starts)), np.int64)
        for min_positions in selected_positions:
            min_positions[:] = (
                np.minimum.reduceat(sort_keys, text_starts) & _POSITION_BITS
            )
            sort_keys[min_positions] = sentinel
        in_text_order = labelled[np.sort(selected_positions, axis=0)]
        signatures[:, i] = reduce(
            arrays.combine, in_text_order, np.full(len(text_starts), seed)
        )
    return signatures

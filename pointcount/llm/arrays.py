"""NumPy views of Arrow batches for vectorised text processing within tasks.

Ragged data is a flat array plus ``offsets``, where group ``i`` is ``offsets[i]:offsets[i + 1]``.
Records too numerous to shuffle as individual rows are *packed* into one row per destination,
with each binary column holding the raw bytes of an array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_CACHE_BLOCK_SIZE = 2**14
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts; ``offsets`` groups them by text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive groups of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 64-bit hashes and the run offsets of the sorted values.

    Sorting values is several times faster than ``argsort``, so indices are packed into the low
    bits. A second sort fixes the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    return order, run_offsets(sorted_hashes)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each distinct key's first index, then the per-key sums of ``values``, in key order."""
    order, offsets = sort_hashes(keys)
    run_starts = offsets[:-1]
    return order[run_starts], *(
        np.add.reduceat(value[order], run_starts) for value in values
    )


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into even slices of about ``target_size`` or less."""
    offsets = sizes_to_offsets(sizes + 1)
    slice_count = max(round(offsets[-1] / target_size), 1)
    boundaries = run_offsets(offsets[:-1] * slice_count // max(offsets[-1], 1))
    for start, stop in zip(boundaries[:-1], boundaries[1:], strict=True):
        yield batch.slice(start, stop - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )
    # Python workers are reused, so release memory to keep later tasks from inheriting this peak.
    pa.default_memory_pool().release_unused()


def get_byte_buffer(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the read-only byte buffer and row offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialise an array as one binary value per group, or a single value without ``offsets``."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack(
    key: str, destinations: np.ndarray, **arrays: np.ndarray | None
) -> pa.RecordBatch:
    """Pack arrays into one row per destination, preserving element order. None becomes null."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(destinations[order])
    columns = {key: pa.array(destinations[order[offsets[:-1]]].astype(np.int64))}
    for name, values in arrays.items():
        nulls = pa.nulls(len(offsets) - 1, pa.binary())
        columns[name] = (
            nulls if values is None else to_binary_column(values[order], offsets)
        )
    return pa.record_batch(columns)


def pack_row(key: str, destination: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Pack whole arrays, which may differ in length, into a single row for one destination."""
    packed = {name: to_binary_column(values) for name, values in arrays.items()}
    return pa.record_batch({key: pa.array([destination], pa.int64()), **packed})


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack a binary column into one concatenated, read-only array."""
    return get_byte_buffer(column)[0].view(dtype)


def iter_row_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for cases where each packed row is a unit of work."""
    for batch in batches:
        yield from (batch.slice(row, 1) for row in range(len(batch)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = values.copy()
    for start in range(0, len(mixed), _CACHE_BLOCK_SIZE):
        block = mixed[start : start + _CACHE_BLOCK_SIZE]
        block ^= block >> np.uint64(30)
        block *= np.uint64(0xBF58476D1CE4E5B9)
        block ^= block >> np.uint64(27)
        block *= np.uint64(0x94D049BB133111EB)
        block ^= block >> np.uint64(31)
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition the hash space evenly, so that sorted hashes are also sorted by shard."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding 8-byte windows as little-endian uint64 values, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span."""
    windows = uint64_windows(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        sizes = np.minimum(np.repeat(lengths[long_spans], extra_chunks) - offsets, 8)
        chunks = (
            windows[np.repeat(starts[long_spans], extra_chunks) + offsets]
            & _LOW_BYTE_MASKS[sizes]
        )
        chunks = combine(offsets.view(np.uint64), mix64(chunks))
        hashes[long_spans] += np.add.reduceat(
            chunks, sizes_to_offsets(extra_chunks)[:-1]
        )
    return combine(hashes, lengths.astype(np.uint64))


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def find_words(in_word: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Find the spans of consecutive ``in_word`` bytes. Spans never cross text boundaries."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word > is_continuation[:-1])
    lengths = np.flatnonzero(in_word > is_continuation[1:]) + 1 - starts
    return WordSpans(starts, lengths, np.searchsorted(starts, text_offsets))


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, WordSpans]:
    """Return the lowercased bytes and word spans, splitting on non-alphanumeric ASCII."""
    data, offsets = get_byte_buffer(pc.utf8_lower(texts))
    in_word = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    return data, find_words(in_word, offsets)

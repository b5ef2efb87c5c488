"""Exact substring deduplication: remove passages that already appear in an earlier document.

The suffix index identifies candidate segments by prefix match. Only those segments are fetched,
and their windows are compared byte for byte, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointcount.llm import arrays, suffix_arrays
from pointcount.llm.corpus import select_document_texts, split_by_id_range, join_by_id
from pointcount.llm.suffix_arrays import (
    MIN_LENGTH,
    LOCATION_DTYPE,
    SamplingConfig,
    SuffixIndex,
    extract_substrings,
)
from pointcount.runtime.scratch import Workspace, materialize, scratch_space
from pointcount.runtime.sizing import MIB, estimate_task_count

BATCHES = 3

_INPUT_PER_BUCKET = 8 * MIB
_SHARDS_PER_DOCUMENT_GROUP = 4
_SLICE_BYTES = 4 * MIB
_SEGMENTS_SCHEMA = "shard long, stretches binary, places binary, repeats binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _apply_per_shard(
    df: DataFrame, shards: int, func: Callable, schema: str
) -> DataFrame:
    num_partitions = max(1, shards // suffix_arrays.SHARDS_PER_BUCKET)
    return (
        df.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(func, schema)
    )


def _group_by_document(packed: DataFrame, shards: int) -> DataFrame:
    """Regroup packed locations into one row per ``doc_id``. Row size is bounded by text length."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = arrays.unpack(batch["places"], LOCATION_DTYPE)
            shard_ids = suffix_arrays.shard_by_document(locations, num_groups)
            yield arrays.pack("shard", shard_ids, places=locations)

    def split_by_document(shard: pa.Table) -> pa.Table:
        locations = arrays.unpack(shard["places"], LOCATION_DTYPE)
        return pa.table(arrays.pack("doc_id", locations["doc_id"], places=locations))

    num_groups = max(1, shards // _SHARDS_PER_DOCUMENT_GROUP)
    sharded = packed.mapInArrow(assign_shards, "shard long, places binary")
    return _apply_per_shard(
        sharded, shards, split_by_document, "doc_id long, places binary"
    )


def _unpack_locations(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations in a batch of documents and the row index of each location."""
    data, offsets = arrays.get_byte_buffer(batch["places"])
    return data.view(LOCATION_DTYPE), arrays.offsets_to_group_ids(
        offsets // LOCATION_DTYPE.itemsize
    )


def _has_earlier_duplicate(strings: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the fixed-width strings that also occur with a smaller ``doc_id``."""
    encoded = arrays.to_binary_column(
        strings, np.arange(len(strings) + 1)
    ).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]


def _expand_windows(locations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one location per window and the index of its parent in ``locations``."""
    parent_ids = arrays.offsets_to_group_ids(
        arrays.sizes_to_offsets(locations["windows"])
    )
    windows = locations.take(parent_ids)
    windows["start"], windows["windows"] = (
        arrays.concat_ranges(locations["start"], locations["windows"]),
        1,
    )
    return windows, parent_ids


def _segment_width(sampling: SamplingConfig) -> int:
    """Return the maximum segment length plus one byte, rounded up to a multiple of 8 bytes."""
    return (sampling.min_length + sampling.choices + 7) // 8 * 8


def _extract_segments(
    data: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    sampling: SamplingConfig,
):
    """Extract each run of windows as a zero-padded segment whose last byte is the window count."""
    width = _segment_width(sampling)
    segments = extract_substrings(data, starts, width)
    segment_bytes = segments.view(np.uint8).reshape(len(starts), width)
    segment_bytes *= (
        np.arange(width) < np.arange(256)[:, None] + sampling.min_length - 1
    )[window_counts]
    segment_bytes[:, -1] = window_counts
    return segments


def _shard_segments(
    batches, sampling: SamplingConfig, shards: int, crowded: np.ndarray
):
    """Partition matched segments so that identical windows are in the same shard.

    Segments are sharded by suffix. If a very common suffix skews a shard (listed in ``crowded``),
    its segments are split into windows that are sharded individually. Duplicates within a slice of
    documents are resolved locally, before the shuffle.
    """
    for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
        data, offsets = arrays.get_byte_buffer(batch["text"])
        locations, row_ids = _unpack_locations(batch)
        suffixes = suffix_arrays.find_minimizers(data, sampling)[
            offsets[row_ids] + locations["start"]
        ]
        shard_ids = suffix_arrays.shard_by_prefix(
            extract_substrings(data, suffixes, sampling.depth), shards
        )
        is_skewed = np.isin(shard_ids, crowded)
        windows, parent_ids = _expand_windows(locations.compress(is_skewed))
        locations = np.concatenate([locations.compress(~is_skewed), windows])
        row_ids = np.concatenate([row_ids[~is_skewed], row_ids[is_skewed][parent_ids]])
        segments = _extract_segments(
            data, offsets[row_ids] + locations["start"], locations["windows"], sampling
        )
        window_shard_ids = suffix_arrays.shard_by_prefix(
            segments[len(locations) - len(windows) :], shards
        )
        shard_ids = np.concatenate([shard_ids[~is_skewed], window_shard_ids])

        is_unresolved = ~_has_earlier_duplicate(segments, locations["doc_id"])
        repeats = locations.compress(~is_unresolved)
        locations = locations.compress(is_unresolved)
        yield arrays.pack(
            "shard",
            shard_ids[is_unresolved],
            stretches=segments[is_unresolved],
            places=locations,
            repeats=None,
        )
        shard_ids = suffix_arrays.shard_by_document(repeats, shards)
        yield arrays.pack(
            "shard", shard_ids, stretches=None, places=None, repeats=repeats
        )


def _find_repeated_windows(shard: pa.Table, sampling: SamplingConfig) -> pa.Table:
    """Return the packed locations of a shard's windows that also occur with a smaller ``doc_id``."""
    width = _segment_width(sampling)
    locations = arrays.unpack(shard["places"], LOCATION_DTYPE)
    segments = arrays.unpack(shard["stretches"], f"S{width}")
    is_unresolved = ~_has_earlier_duplicate(segments, locations["doc_id"])
    windows, parent_ids = _expand_windows(locations.compress(is_unresolved))
    starts = arrays.concat_ranges(
        np.flatnonzero(is_unresolved) * width, locations["windows"][is_unresolved]
    )
    window_bytes = extract_substrings(
        segments.view(np.uint8), starts, sampling.min_length
    )
    repeat_indices = np.flatnonzero(
        _has_earlier_duplicate(window_bytes, windows["doc_id"])
    )
    # Merge consecutive windows from the same segment back into a single location.
    run_offsets = arrays.run_offsets(
        repeat_indices - np.arange(len(repeat_indices)) + parent_ids[repeat_indices]
    )
    merged = windows.take(repeat_indices[run_offsets[:-1]])
    merged["windows"] = np.diff(run_offsets)
    repeats = [
        merged,
        locations.compress(~is_unresolved),
        arrays.unpack(shard["repeats"], LOCATION_DTYPE),
    ]
    return pa.table({"places": arrays.to_binary_column(np.concatenate(repeats))})


def _remove_spans(batches, min_length: int) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated windows into maximal spans and remove them from the text."""
    for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
        data, offsets = arrays.get_byte_buffer(batch["text"])
        locations, row_ids = _unpack_locations(batch)
        starts = offsets[row_ids] + locations["start"]
        order = np.argsort(starts)
        starts, row_ids = starts[order], row_ids[order]
        ends = np.maximum.accumulate(
            starts + locations["windows"][order] + min_length - 1
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_ids[1:] != row_ids[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        row_ids = row_ids[is_boundary[:-1]]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        output_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
        relative_bounds = [starts - offsets[row_ids], ends - offsets[row_ids]]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": arrays.to_binary_column(data[keep_mask], output_offsets),
            }
        )


def _get_matched_segments(
    workspace: Workspace, texts: DataFrame, index: SuffixIndex
) -> DataFrame:
    """Return the packed segments around index matches. The resulting plan does not read the index."""
    sampling, shards = index.sampling, index.shards
    matches = workspace.store(_group_by_document(index.matches(), shards), "matches")
    shard_segments = partial(
        _shard_segments,
        sampling=sampling,
        shards=shards,
        crowded=index.crowded_shards(),
    )
    return join_by_id(texts, matches).mapInArrow(shard_segments, _SEGMENTS_SCHEMA)


def _find_repeats(
    workspace: Workspace, segments: DataFrame, sampling: SamplingConfig, shards: int
) -> DataFrame:
    """Return the locations to remove from each document, packed in ``places``.

    The segments are materialized so that the text shuffle is freed before the segment shuffle starts.
    """

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeated_windows(shard, sampling)

    repeats = _apply_per_shard(
        workspace.store(segments, "stretches"),
        shards,
        find_shard_repeats,
        "places binary",
    )
    return materialize(_group_by_document(repeats, shards), "repeats")


def _remove_repeats(texts: DataFrame, repeats: DataFrame, min_length: int) -> DataFrame:
    joined = join_by_id(texts, repeats, "left")
    return joined.mapInArrow(
        partial(_remove_spans, min_length=min_length), _RESULT_SCHEMA
    )


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like ``remove_repeated_passages``, but for documents already added to an existing index."""
    texts = select_document_texts(docs)
    with scratch_space(docs.sparkSession, "passages") as workspace:
        segments = _get_matched_segments(workspace, texts, index)
        repeats = _find_repeats(workspace, segments, index.sampling, index.shards)
    return _remove_repeats(texts, repeats, index.sampling.min_length)


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Remove every ``min_length``-byte window that also occurs in a document with a smaller id.

    Returns each document's UTF-8 size (``n_bytes``), the maximal removed ``spans`` as byte offsets
    (``end`` exclusive) and the remaining bytes (``kept``). ``kept`` is binary because a span may
    end inside a multi-byte character. Duplicates are detected against the original input, and
    passages repeated only within a single document are retained.

    Documents are indexed in ``batches`` batches; more batches give smaller shuffles and the same
    result. Nothing is removed from empty, null or short texts. Among identical texts, the one with
    the smallest ``doc_id`` is retained, and long texts are matched in full. See ``corpus`` for
    other edge cases.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    shards = (
        estimate_task_count(docs, _INPUT_PER_BUCKET) * suffix_arrays.SHARDS_PER_BUCKET
    )
    with scratch_space(spark, "passages") as workspace:
        with scratch_space(spark, "suffix-arrays") as index_workspace:
            index = SuffixIndex(index_workspace, shards, min_length)
            for batch in split_by_id_range(texts, batches):
                index.add(batch)
            segments = _get_matched_segments(workspace, texts, index)
        return _remove_repeats(
            texts,
            _find_repeats(workspace, segments, index.sampling, shards),
            min_length,
        )

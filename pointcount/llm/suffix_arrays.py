"""Incremental index of repeated byte strings, stored as log-structured levels of suffix arrays.

Each batch of documents gets its own suffix array, which is merge-scanned against every level for
long matches. Levels with the same number of batches are then compacted, like carries in a binary
counter, so ``n`` batches occupy at most ``log2(n) + 1`` levels and a suffix is rewritten at most
that many times (Bentley and Saxe, 1980).

The arrays are sparse. For every window of ``min_length`` bytes, one suffix starting in its first
half is sampled based only on the window's content, and only sampled suffixes are sorted (Grabowski
and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015). Identical windows yield
suffixes with the same prefix, so no repeat is missed even though only one suffix in 14 is kept.

Each suffix is stored with its prefix, so scans never read the source text. Arrays are sharded by
prefix hash, and each shard is packed into one row in lexicographic order. Levels are bucketed by
shard, so only the new batch is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.llm import arrays
from pointcount.llm.buckets import BucketedTables, load_state, save_state
from pointcount.llm.corpus import select_document_texts
from pointcount.runtime.scratch import Workspace
from pointcount.runtime.session import create_literal_df

MIN_LENGTH = 50
SHARDS_PER_BUCKET = 16
MAX_SKEWED_SHARDS = 100_000

# Consecutive windows in a document that share a minimizer: the first offset and the window count.
LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "u1")])

_LEVEL_SCHEMA = "shard long, prefixes binary, places binary, matches binary, load long"
_SLICE_BYTES = 8 * 2**20
_CACHE_BLOCK_BYTES = 2**16


@dataclass(frozen=True)
class SamplingConfig:
    """Suffix sampling parameters that guarantee every repeat of ``min_length`` bytes is found."""

    min_length: int

    @property
    def depth(self) -> int:
        """Sort prefix length in bytes: about half a window, in whole machine words."""
        return 8 * max(1, self.min_length // 16)

    @property
    def choices(self) -> int:
        """Number of candidate suffixes per window. Each candidate's prefix fits in the window."""
        return min(self.min_length - self.depth + 1, 255)


class SuffixArray(NamedTuple):
    """Sorted, distinct ``prefixes`` and their locations (``places``), zeroed once matched."""

    prefixes: np.ndarray
    places: np.ndarray


def extract_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return ``length`` bytes from each start as fixed-width strings, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    return np.ndarray(len(data), f"S{length}", padded, strides=(1,))[starts]


def shard_by_prefix(prefixes: np.ndarray, shards: int) -> np.ndarray:
    """Hash each fixed-width prefix to a shard. The width must be a multiple of 8 bytes."""
    words = prefixes.view(np.uint64).reshape(len(prefixes), prefixes.itemsize // 8)
    return arrays.assign_shards(arrays.mix64(reduce(arrays.combine, words.T)), shards)


def shard_by_document(locations: np.ndarray, shards: int) -> np.ndarray:
    """Shard by ``doc_id`` hash to evenly distribute locations that are only passed through."""
    return arrays.assign_shards(
        arrays.mix64(locations["doc_id"].astype(np.uint64)), shards
    )


def find_minimizers(data: np.ndarray, sampling: SamplingConfig) -> np.ndarray:
    """Return the offset of the lowest-hash suffix in each window, taking the leftmost on ties."""
    minimizers = np.empty(max(len(data) - sampling.min_length + 1, 0), np.int32)
    words = arrays.uint64_windows(data)
    positions = np.arange(2 * _CACHE_BLOCK_BYTES, dtype=np.uint64)
    for start in range(0, len(minimizers), _CACHE_BLOCK_BYTES):
        count = min(_CACHE_BLOCK_BYTES, len(minimizers) - start)
        keys = (
            words[start : start + count + sampling.choices - 1] * arrays.GOLDEN_RATIO_64
        )
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= positions[: len(keys)]
        width = 1
        while width < sampling.choices:
            step = min(width, sampling.choices - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        minimizers[start : start + count] = keys.astype(np.uint32) + start
    return minimizers


def _sample_suffixes(batch: pa.RecordBatch, sampling: SamplingConfig) -> SuffixArray:
    """Return the sampled suffixes of a batch of documents, in text order."""
    data, offsets = arrays.get_byte_buffer(batch["text"])
    minimizers = find_minimizers(data, sampling)
    runs = arrays.run_offsets(minimizers)
    suffixes = minimizers[runs[:-1]]
    doc_indices = np.searchsorted(offsets, suffixes, "right") - 1
    starts = np.maximum(runs[:-1], offsets[doc_indices])
    windows = (
        np.minimum(runs[1:], offsets[doc_indices + 1] - sampling.min_length + 1)
        - starts
    )
    valid = windows > 0
    locations = np.empty(np.count_nonzero(valid), LOCATION_DTYPE)
    locations["doc_id"] = batch["doc_id"].to_numpy()[doc_indices[valid]]
    locations["start"], locations["windows"] = (starts - offsets[doc_indices])[
        valid
    ], windows[valid]
    return SuffixArray(
        extract_substrings(data, suffixes[valid], sampling.depth), locations
    )


def merge(parts: Sequence[SuffixArray]) -> tuple[SuffixArray, np.ndarray]:
    """Merge suffixes into one sorted array and return it with the locations of all matches.

    The sort takes linear time on presorted parts. Matching suffixes are deduplicated into a single
    entry, so even a string that occurs in a third of all documents does not skew the array.
    """
    prefixes = np.concatenate([part.prefixes for part in parts])
    order = np.argsort(prefixes, kind="stable")
    prefixes = prefixes[order]
    locations = np.concatenate([part.places for part in parts]).take(order)
    runs = arrays.run_offsets(prefixes)
    sizes = np.diff(runs)
    matches = locations.compress(
        np.repeat(sizes > 1, sizes) & (locations["windows"] > 0)
    )
    merged = SuffixArray(prefixes[runs[:-1]], locations.take(runs[:-1]))
    merged.places[sizes > 1] = (0, 0, 0)
    return merged, matches


def merge_scan(new: SuffixArray, level: SuffixArray) -> np.ndarray:
    """Return both arrays' locations for shared prefixes, zeroing those of ``new`` in place."""
    prefixes = np.concatenate([level.prefixes, new.prefixes])
    order = np.argsort(prefixes, kind="stable")
    prefixes = prefixes[order]
    pairs = np.flatnonzero(prefixes[1:] == prefixes[:-1])
    level_indices = order[pairs]
    new_indices = order[pairs + 1] - len(level.prefixes)
    matches = np.concatenate(
        [level.places.take(level_indices), new.places.take(new_indices)]
    )
    new.places[new_indices] = (0, 0, 0)
    return matches.compress(matches["windows"] > 0)


def _build_sorted_runs(
    batches, sampling: SamplingConfig, shards: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each slice of documents and partition them by shard."""
    for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
        sampled = _sample_suffixes(batch, sampling)
        _, loads = np.unique(
            shard_by_prefix(sampled.prefixes, shards), return_counts=True
        )
        run, matches = merge([sampled])
        shard_ids = shard_by_prefix(run.prefixes, shards)
        rows = arrays.pack("shard", shard_ids, **run._asdict(), matches=None)
        yield rows.append_column("load", pa.array(loads))
        shard_ids = shard_by_document(matches, shards)
        rows = arrays.pack(
            "shard", shard_ids, prefixes=None, places=None, matches=matches
        )
        yield rows.append_column("load", pa.array(np.zeros(len(rows), np.int64)))


def _build_level(batches, sampling: SamplingConfig, scanned: int, absorbed: int):
    """Compact each shard's new runs with the newest levels and scan older levels for matches."""

    def unpack_parts(parts: pa.StructArray) -> tuple[SuffixArray, np.ndarray, int]:
        prefixes = arrays.unpack(parts.field("prefixes"), f"S{sampling.depth}")
        array = SuffixArray(
            prefixes, arrays.unpack(parts.field("places"), LOCATION_DTYPE)
        )
        load = parts.field("load").to_numpy().sum()
        return array, arrays.unpack(parts.field("matches"), LOCATION_DTYPE), load

    for row in arrays.iter_row_batches(batches):
        levels = [unpack_parts(row[f"level_{i}"]) for i in range(scanned + absorbed)]
        parts, known_matches, loads = zip(
            unpack_parts(row["runs"].flatten()), *levels[scanned:], strict=True
        )
        array, merge_matches = merge(parts)
        scan_matches = [merge_scan(array, level) for level, _, _ in levels[:scanned]]
        matches = np.concatenate([*known_matches, merge_matches, *scan_matches])
        level = arrays.pack_row(
            "shard", row["shard"][0], **array._asdict(), matches=matches
        )
        yield level.append_column("load", pa.array([sum(loads)], pa.int64()))


class SuffixIndex:
    """Suffix array levels stored in a workspace. An existing index resumes with its saved settings.

    Set ``shards`` to about one per megabyte of text that the index will eventually hold.
    """

    def __init__(
        self, space: Workspace, shards: int = 1024, min_length: int = MIN_LENGTH
    ):
        if min_length < 8:
            raise ValueError(f"Repeats must be at least 8 bytes long, got {min_length}")
        self._space = space
        self._state = load_state(space) or {
            "shards": shards,
            "length": min_length,
            "levels": {},
        }
        self.shards, self.sampling = self._state["shards"], SamplingConfig(
            self._state["length"]
        )
        self._tables = BucketedTables(space, "shard", self.shards // SHARDS_PER_BUCKET)

    @property
    def level_sizes(self) -> list[int]:
        """Number of batches in each level, oldest first."""
        return list(self._state["levels"].values())

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents. Their IDs must be new, but batches need not be in ID order."""
        scanned = dict(self._state["levels"])
        absorbed = []
        size = 1
        while scanned and size == next(reversed(scanned.values())):
            absorbed.append(scanned.popitem()[0])
            size *= 2

        payload = F.struct("prefixes", "places", "matches", "load")
        build_runs = partial(
            _build_sorted_runs, sampling=self.sampling, shards=self.shards
        )
        # A match's shard depends on its slice, so sort the input to keep task retries deterministic.
        runs = (
            select_document_texts(docs)
            .sortWithinPartitions("doc_id")
            .mapInArrow(build_runs, _LEVEL_SCHEMA)
        )
        # Shards with no rows in this batch must still carry over data from the compacted levels.
        all_shards = self._space.spark.range(self.shards).selectExpr(
            "id AS shard", "0L AS load"
        )
        runs = self._tables.align(
            runs.unionByName(all_shards, allowMissingColumns=True)
        )
        shards = runs.groupBy("shard").agg(F.collect_list(payload).alias("runs"))
        for i, name in enumerate([*scanned, *absorbed]):
            level = self._tables.read(name, _LEVEL_SCHEMA).select(
                "shard", payload.alias(f"level_{i}")
            )
            shards = shards.join(level.hint("merge"), "shard")
        build_level = partial(
            _build_level,
            sampling=self.sampling,
            scanned=len(scanned),
            absorbed=len(absorbed),
        )
        name = self._tables.write(
            shards.mapInArrow(build_level, _LEVEL_SCHEMA), "level"
        )
        self._state = {**self._state, "levels": {**scanned, name: size}}
        save_state(self._space, self._state)
        self._tables.release(*absorbed)

    def matches(self) -> DataFrame:
        """Return packed locations (``places``) covering all repeated windows, not deduplicated."""
        return self._levels().select(F.col("matches").alias("places"))

    def crowded_shards(self) -> np.ndarray:
        """Return the most skewed shards with over twice the mean suffix count, counting repeats."""
        loads = self._levels().groupBy("shard").agg(F.sum("load").alias("load"))
        mean_load = (loads.agg(F.sum("load")).first()[0] or 0) / self.shards
        skewed = loads.filter(F.col("load") > 2 * mean_load).orderBy(F.desc("load"))
        return np.array([row.shard for row in skewed.take(MAX_SKEWED_SHARDS)], np.int64)

    def _levels(self) -> DataFrame:
        levels = [
            self._tables.read(name, _LEVEL_SCHEMA) for name in self._state["levels"]
        ]
        return reduce(
            DataFrame.union,
            levels,
            create_literal_df(self._space.spark, [], _LEVEL_SCHEMA),
        )
